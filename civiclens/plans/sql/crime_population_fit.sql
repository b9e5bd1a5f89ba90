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
yr AS (
    SELECT CAST(c.year AS INTEGER) AS year, c.community, c.incident_count, p.population,
           CAST(round(CAST(c.incident_count AS DOUBLE) * 100000 / NULLIF(p.population, 0)) AS BIGINT) AS crime_rate
    FROM (SELECT community, crime_year AS year, CAST(sum(crime_count) AS BIGINT) AS incident_count
          FROM crime WHERE community IS NOT NULL AND crime_year BETWEEN 2012 AND 2016 GROUP BY ALL) c
    JOIN pop p USING (community, year)
)
, pairs AS (SELECT CAST(population AS HUGEINT) AS x, CAST(incident_count AS HUGEINT) AS y FROM yr WHERE population IS NOT NULL AND incident_count IS NOT NULL),
m AS (SELECT count(*) AS n, sum(x) AS sx, sum(y) AS sy, sum(x*x) AS sxx, sum(x*y) AS sxy, avg(x) AS mx, avg(y) AS my FROM pairs),
f AS (SELECT n, CAST(n * sxy - sx * sy AS DOUBLE) / NULLIF(CAST(n * sxx - sx * sx AS DOUBLE), 0) AS slope, mx, my FROM m)
SELECT CAST(n AS BIGINT) AS n, slope, my - slope * mx AS intercept,
       'Y = ' || CAST(CAST(slope AS DECIMAL(38,6)) AS VARCHAR) || 'X + ' || CAST(CAST(my - slope * mx AS DECIMAL(38,6)) AS VARCHAR) AS equation
FROM f
