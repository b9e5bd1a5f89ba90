-- Getis-Ord Gi* of every service over every used cell, written out cell by cell.
WITH latest AS (
    SELECT * FROM service_requests
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY updated_at DESC) = 1
), placed AS (
    SELECT service_name, floor(latitude * 100)::BIGINT AS cell_lat, floor(longitude * 100)::BIGINT AS cell_lon
    FROM latest WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
), cells AS (
    SELECT DISTINCT cell_lat, cell_lon FROM placed
), counts AS (
    SELECT service_name, cell_lat, cell_lon, count(p.service_name) AS x
    FROM (SELECT DISTINCT service_name FROM placed) CROSS JOIN cells LEFT JOIN placed p USING (service_name, cell_lat, cell_lon)
    GROUP BY ALL
), stats AS (
    SELECT service_name, avg(x) AS m, stddev_pop(x) AS s, count(*) AS n FROM counts GROUP BY service_name
), sums AS (
    SELECT a.service_name, a.cell_lat, a.cell_lon, any_value(a.x) AS requests, count(*) AS w, sum(b.x) AS total
    FROM counts a JOIN counts b ON a.service_name = b.service_name
        AND b.cell_lat BETWEEN a.cell_lat - 1 AND a.cell_lat + 1 AND b.cell_lon BETWEEN a.cell_lon - 1 AND a.cell_lon + 1
    GROUP BY ALL
)
SELECT service_name, cell_lat, cell_lon, requests::BIGINT AS requests, z_score FROM (
    SELECT *, (total - w * m) / nullif(s * sqrt((n * w - w * w) / nullif(n - 1, 0)), 0) AS z_score
    FROM sums JOIN stats USING (service_name)
) WHERE z_score > 1.96
