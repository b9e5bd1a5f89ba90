WITH req AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT * REPLACE (upper(rtrim(community)) AS community),
               row_number() OVER (PARTITION BY request_id ORDER BY updated_at DESC) AS rn
        FROM service_requests
    ) WHERE rn = 1
)
, h AS (
    SELECT service_name, agency,
           CASE WHEN closed_at IS NOT NULL AND closed_at >= requested_at THEN (epoch_us(closed_at) - epoch_us(requested_at)) / 3600000000.0 END AS hours
    FROM req
)
SELECT service_name, agency, CAST(count(*) AS BIGINT) AS requests, CAST(count(hours) AS BIGINT) AS closed,
       avg(hours) AS mean_hours, median(hours) AS median_hours
FROM h GROUP BY ALL
