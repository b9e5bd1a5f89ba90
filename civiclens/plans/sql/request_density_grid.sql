WITH req AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT * REPLACE (upper(rtrim(community)) AS community),
               row_number() OVER (PARTITION BY request_id ORDER BY updated_at DESC) AS rn
        FROM service_requests
    ) WHERE rn = 1
)
SELECT CAST(floor(latitude * 100) AS BIGINT) AS cell_lat, CAST(floor(longitude * 100) AS BIGINT) AS cell_lon,
       CAST(year(requested_at AT TIME ZONE 'UTC') AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS requests, CAST(count(DISTINCT service_name) AS BIGINT) AS services
FROM req WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY ALL
