SELECT time_bucket(INTERVAL 1 hour, v.at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS window_start, v.community AS community, CAST(count(*) AS BIGINT) AS requests
FROM (SELECT request_id, arg_min(struct_pack(at := requested_at, community := upper(rtrim(community))), updated_at) AS v FROM service_requests GROUP BY request_id)
GROUP BY ALL
