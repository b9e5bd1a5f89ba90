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
yr_all AS (
    SELECT CAST(c.year AS INTEGER) AS year, c.community, c.incident_count, p.population,
           CAST(round(CAST(c.incident_count AS DOUBLE) * 100000 / NULLIF(p.population, 0)) AS BIGINT) AS crime_rate
    FROM (SELECT community, crime_year AS year, CAST(sum(crime_count) AS BIGINT) AS incident_count
          FROM crime WHERE community IS NOT NULL AND crime_year BETWEEN 2012 AND 2019 GROUP BY ALL) c
    JOIN pop p USING (community, year)
)
, m AS (
    SELECT community, count(*) AS n, sum(CAST(year AS HUGEINT)) AS sx, sum(CAST(crime_rate AS HUGEINT)) AS sy,
           sum(CAST(year AS HUGEINT) * year) AS sxx, sum(CAST(year AS HUGEINT) * crime_rate) AS sxy, avg(year) AS mx, avg(crime_rate) AS my
    FROM yr_all WHERE crime_rate IS NOT NULL GROUP BY 1
),
f AS (SELECT community, n, CASE WHEN n >= 2 THEN CAST(n * sxy - sx * sy AS DOUBLE) / NULLIF(CAST(n * sxx - sx * sx AS DOUBLE), 0) END AS slope, mx, my FROM m)
SELECT community, CAST(n AS BIGINT) AS n, slope, my - slope * (mx - 2012) AS intercept_2012 FROM f
