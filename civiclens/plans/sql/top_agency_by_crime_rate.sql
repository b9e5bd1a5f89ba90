WITH req AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT * REPLACE (upper(rtrim(community)) AS community),
               row_number() OVER (PARTITION BY request_id ORDER BY updated_at DESC) AS rn
        FROM service_requests
    ) WHERE rn = 1
),
crime AS (
    SELECT DISTINCT stat_id, sector, upper(rtrim(community)) AS community, lower(group_category) AS group_category,
           category, crime_count, resident_count, crime_year, crime_month, loaded_at
    FROM crime_stats
),
pop AS (
    SELECT community, year, record_id, population, dwelling_count FROM (
        SELECT upper(rtrim(community)) AS community, CAST(year(census_date) AS INTEGER) AS year, record_id, population, dwelling_count,
               row_number() OVER (PARTITION BY upper(rtrim(community)), year(census_date) ORDER BY record_id DESC) AS rn
        FROM population_history WHERE community IS NOT NULL
    ) WHERE rn = 1
),
yr AS (
    SELECT CAST(c.year AS INTEGER) AS year, c.community, c.incident_count, p.population,
           CAST(round(CAST(c.incident_count AS DOUBLE) * 100000 / NULLIF(p.population, 0)) AS BIGINT) AS crime_rate
    FROM (SELECT community, crime_year AS year, CAST(sum(crime_count) AS BIGINT) AS incident_count
          FROM crime WHERE community IS NOT NULL AND crime_year BETWEEN 2012 AND 2016 GROUP BY ALL) c
    JOIN pop p USING (community, year)
)
, cnt AS (SELECT community, agency, count(*) AS request_count FROM req WHERE community IS NOT NULL GROUP BY ALL),
win AS (SELECT c.* FROM cnt c JOIN (SELECT community, max(request_count) AS mx FROM cnt GROUP BY 1) m
        ON c.community = m.community AND c.request_count = m.mx)
SELECT w.community, y.crime_rate, w.agency, CAST(w.request_count AS BIGINT) AS request_count
FROM win w JOIN (SELECT community, crime_rate FROM yr WHERE year = 2016) y USING (community)
ORDER BY y.crime_rate DESC NULLS LAST
