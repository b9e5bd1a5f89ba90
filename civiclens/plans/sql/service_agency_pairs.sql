SELECT service_name, agency, CAST(count(DISTINCT request_id) AS BIGINT) AS requests FROM service_requests GROUP BY ALL
