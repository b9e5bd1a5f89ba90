WITH per AS (
    SELECT request_id, count(*) AS rows, count(DISTINCT updated_at) AS versions,
           arg_max(service_name, updated_at) AS service_name, arg_max(status, updated_at) AS last_status, arg_min(status, updated_at) AS first_status
    FROM service_requests GROUP BY 1
)
SELECT service_name, CAST(count(*) AS BIGINT) AS requests, CAST(sum(rows) AS BIGINT) AS input_rows, CAST(sum(versions) AS BIGINT) AS versions,
       CAST(sum(rows) - sum(versions) AS BIGINT) AS repeated_rows, CAST(count(*) FILTER (WHERE versions > 1) AS BIGINT) AS multi_version,
       CAST(count(*) FILTER (WHERE last_status IS DISTINCT FROM first_status) AS BIGINT) AS changed_status
FROM per GROUP BY 1
