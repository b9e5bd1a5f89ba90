WITH req AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY updated_at DESC) AS rn FROM service_requests
    ) WHERE rn = 1
),
h AS (
    SELECT service_name, CAST(year(requested_at AT TIME ZONE 'UTC') AS INTEGER) AS year,
           (epoch_us(closed_at) - epoch_us(requested_at)) / 3600000000.0 AS hours
    FROM req WHERE closed_at IS NOT NULL AND closed_at >= requested_at
)
SELECT service_name, year, CAST(count(*) AS BIGINT) AS closed, avg(hours) AS mean_hours, median(hours) AS median_hours
FROM h GROUP BY ALL
