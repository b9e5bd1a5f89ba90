SELECT request_id, requested_at, updated_at, closed_at, status, source, service_name, agency, division,
       upper(rtrim(community)) AS community, CASE WHEN requested_year > 0 THEN requested_year END AS year, latitude, longitude, notes,
       CAST(version_count AS BIGINT) AS version_count
FROM (
    SELECT *, count(DISTINCT updated_at) OVER (PARTITION BY request_id) AS version_count,
           row_number() OVER (PARTITION BY request_id ORDER BY updated_at DESC) AS rn
    FROM service_requests
) WHERE rn = 1
