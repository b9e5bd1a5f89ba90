SELECT request_id, updated_at, service_name, agency, community, requested_year
FROM service_requests WHERE requested_year IS NOT NULL AND requested_year <> 0
