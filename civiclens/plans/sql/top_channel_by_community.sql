WITH req AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT * REPLACE (upper(rtrim(community)) AS community),
               row_number() OVER (PARTITION BY request_id ORDER BY updated_at DESC) AS rn
        FROM service_requests
    ) WHERE rn = 1
)
, cnt AS (SELECT community, source, count(*) AS request_count FROM req WHERE community IS NOT NULL GROUP BY ALL)
SELECT c.community, c.source, CAST(c.request_count AS BIGINT) AS request_count FROM cnt c
JOIN (SELECT community, max(request_count) AS mx FROM cnt GROUP BY 1) m ON c.community = m.community AND c.request_count = m.mx
