WITH req AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT * REPLACE (upper(rtrim(community)) AS community),
               row_number() OVER (PARTITION BY request_id ORDER BY updated_at DESC) AS rn
        FROM service_requests
    ) WHERE rn = 1
)
, c AS (SELECT agency, CAST(year(requested_at AT TIME ZONE 'UTC') AS INTEGER) AS year, source, count(*) AS requests FROM req GROUP BY ALL)
SELECT agency, year, source, CAST(requests AS BIGINT) AS requests, CAST(requests AS DOUBLE) / sum(requests) OVER (PARTITION BY agency, year) AS share FROM c
