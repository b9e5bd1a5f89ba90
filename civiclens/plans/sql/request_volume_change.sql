WITH req AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT * REPLACE (upper(rtrim(community)) AS community),
               row_number() OVER (PARTITION BY request_id ORDER BY updated_at DESC) AS rn
        FROM service_requests
    ) WHERE rn = 1
)
, r AS (SELECT community, year(requested_at AT TIME ZONE 'UTC') AS y FROM req WHERE community IS NOT NULL AND year(requested_at AT TIME ZONE 'UTC') IN (2015, 2016)),
c AS (SELECT community, count(*) FILTER (WHERE y = 2015) AS b, count(*) FILTER (WHERE y = 2016) AS a FROM r GROUP BY 1)
SELECT community, CAST(NULLIF(b, 0) AS BIGINT) AS count_before, CAST(NULLIF(a, 0) AS BIGINT) AS count_after,
       CAST(NULLIF(a, 0) - NULLIF(b, 0) AS DOUBLE) * 100 / NULLIF(b, 0) AS change_pct
FROM c
