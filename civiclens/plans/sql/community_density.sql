WITH area AS (
  SELECT upper(rtrim(community)) AS community, arg_min(coalesce(land_area_km2, -1), area_id) AS km2
  FROM community_areas GROUP BY 1),
panel AS (
WITH crime AS (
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
req AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT * REPLACE (upper(rtrim(community)) AS community),
               row_number() OVER (PARTITION BY request_id ORDER BY updated_at DESC) AS rn
        FROM service_requests
    ) WHERE rn = 1
)
, k AS (
    SELECT community, year FROM pop WHERE year BETWEEN 2012 AND 2019
    UNION SELECT community, crime_year FROM crime WHERE community IS NOT NULL AND crime_year BETWEEN 2012 AND 2019
    UNION SELECT upper(rtrim(community)), status_year FROM business_licenses WHERE community IS NOT NULL AND status_year BETWEEN 2012 AND 2019
    UNION SELECT community, CAST(year(requested_at AT TIME ZONE 'UTC') AS INTEGER) FROM req WHERE community IS NOT NULL AND year(requested_at AT TIME ZONE 'UTC') BETWEEN 2012 AND 2019
),
cr AS (SELECT community, crime_year AS year,
              CASE WHEN count(*) FILTER (WHERE group_category = 'crime') > 0 THEN sum(crime_count) FILTER (WHERE group_category = 'crime') ELSE 0 END AS crime_count,
              CASE WHEN count(*) FILTER (WHERE group_category = 'disorder') > 0 THEN sum(crime_count) FILTER (WHERE group_category = 'disorder') ELSE 0 END AS disorder_count
       FROM crime WHERE community IS NOT NULL GROUP BY ALL),
li AS (SELECT upper(rtrim(community)) AS community, status_year AS year, count(*) AS license_count FROM business_licenses WHERE community IS NOT NULL GROUP BY ALL),
rq AS (SELECT community, CAST(year(requested_at AT TIME ZONE 'UTC') AS INTEGER) AS year, count(*) AS request_count FROM req WHERE community IS NOT NULL GROUP BY ALL)
SELECT k.community, CAST(k.year AS INTEGER) AS year, p.population, CAST(coalesce(cr.crime_count, 0) AS BIGINT) AS crime_count,
       CAST(coalesce(cr.disorder_count, 0) AS BIGINT) AS disorder_count, CAST(coalesce(li.license_count, 0) AS BIGINT) AS license_count,
       CAST(coalesce(rq.request_count, 0) AS BIGINT) AS request_count,
       CAST(coalesce(cr.crime_count, 0) AS DOUBLE) * 100000 / NULLIF(p.population, 0) AS crime_rate
FROM k LEFT JOIN pop p USING (community, year) LEFT JOIN cr USING (community, year)
LEFT JOIN li USING (community, year) LEFT JOIN rq USING (community, year)
)
SELECT a.community, CASE WHEN km2 <> -1 THEN km2 END AS land_area_km2, p.population,
       CASE WHEN p.year IS NULL THEN 0 ELSE p.crime_count END AS crime_count,
       CAST(coalesce(p.license_count, 0) AS BIGINT) AS license_count,
       CAST(coalesce(p.request_count, 0) AS BIGINT) AS request_count,
       CASE WHEN km2 > 0 THEN p.population / km2 END AS residents_per_km2,
       CASE WHEN km2 > 0 THEN (CASE WHEN p.year IS NULL THEN 0 ELSE p.crime_count END) / km2 END AS crimes_per_km2,
       CASE WHEN km2 > 0 THEN coalesce(p.license_count, 0) / km2 END AS licenses_per_km2,
       CASE WHEN km2 > 0 THEN coalesce(p.request_count, 0) / km2 END AS requests_per_km2
FROM area a LEFT JOIN panel p ON p.community = a.community AND p.year = 2016
