WITH versions AS (
  SELECT DISTINCT request_id, updated_at, closed_at, status, service_name, agency, upper(rtrim(community)) AS community
  FROM service_requests)
SELECT request_id, row_number() OVER w AS version, updated_at AS valid_from, lead(updated_at) OVER w AS valid_to,
       closed_at, status, service_name, agency, community
FROM versions
WINDOW w AS (PARTITION BY request_id ORDER BY updated_at)
