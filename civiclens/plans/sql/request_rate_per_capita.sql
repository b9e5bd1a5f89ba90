WITH req AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT * REPLACE (upper(rtrim(community)) AS community),
               row_number() OVER (PARTITION BY request_id ORDER BY updated_at DESC) AS rn
        FROM service_requests
    ) WHERE rn = 1
),
pop AS (
    SELECT community, year, record_id, population, dwelling_count FROM (
        SELECT upper(rtrim(community)) AS community, CAST(year(census_date) AS INTEGER) AS year, record_id, population, dwelling_count,
               row_number() OVER (PARTITION BY upper(rtrim(community)), year(census_date) ORDER BY record_id DESC) AS rn
        FROM population_history WHERE community IS NOT NULL
    ) WHERE rn = 1
)
, c AS (SELECT community, CAST(year(requested_at AT TIME ZONE 'UTC') AS INTEGER) AS year, count(*) AS request_count FROM req WHERE community IS NOT NULL GROUP BY ALL)
SELECT community, year, CAST(request_count AS BIGINT) AS request_count, p.population,
       CAST(request_count AS DOUBLE) * 100000 / NULLIF(p.population, 0) AS rate
FROM c JOIN pop p USING (community, year)
