WITH req AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT * REPLACE (upper(rtrim(community)) AS community),
               row_number() OVER (PARTITION BY request_id ORDER BY updated_at DESC) AS rn
        FROM service_requests
    ) WHERE rn = 1
)
, months AS (SELECT unnest(range(0, 96)) AS mi),
ends AS (SELECT mi, make_timestamptz(2012 + (mi + 1) // 12, (mi + 1) % 12 + 1, 1, 0, 0, 0, 'UTC') AS t,
                make_date(2012 + mi // 12, mi % 12 + 1, 1) AS month FROM months),
ag AS (SELECT DISTINCT community FROM req WHERE community IS NOT NULL)
SELECT e.month, a.community,
       CAST((SELECT count(*) FROM req r WHERE r.community = a.community AND r.requested_at <= e.t
             AND (r.closed_at IS NULL OR r.closed_at > e.t)) AS BIGINT) AS open_requests
FROM ends e, ag a
