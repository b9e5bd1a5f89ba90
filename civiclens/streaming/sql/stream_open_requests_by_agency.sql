WITH req AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT * REPLACE (upper(rtrim(community)) AS community),
               row_number() OVER (PARTITION BY request_id ORDER BY updated_at DESC) AS rn
        FROM service_requests
    ) WHERE rn = 1
)
SELECT agency, CAST(count(*) FILTER (WHERE closed_at IS NULL) AS BIGINT) AS open_requests, CAST(count(*) AS BIGINT) AS total_requests
FROM req GROUP BY agency
