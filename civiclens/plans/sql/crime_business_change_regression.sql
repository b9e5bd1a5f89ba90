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
, b AS (SELECT community, crime_rate FROM yr WHERE year = 2015),
a AS (SELECT community, crime_rate FROM yr WHERE year = 2016),
cr AS (SELECT community, CAST(a.crime_rate - b.crime_rate AS DOUBLE) * 100 / NULLIF(b.crime_rate, 0) AS x FROM b FULL OUTER JOIN a USING (community)),
lic AS (SELECT upper(rtrim(community)) AS community, status_year FROM business_licenses WHERE community IS NOT NULL AND status_year IN (2015, 2016)),
lc AS (
    SELECT community,
           CAST(count(*) FILTER (WHERE status_year = 2016) - count(*) FILTER (WHERE status_year = 2015) AS DOUBLE) * 100
             / NULLIF(count(*) FILTER (WHERE status_year = 2015), 0) * CASE WHEN count(*) FILTER (WHERE status_year = 2016) > 0 THEN 1 END AS y
    FROM lic GROUP BY community
),
pairs AS (SELECT x, y FROM cr JOIN lc USING (community) WHERE x IS NOT NULL AND y IS NOT NULL),
m AS (SELECT CAST(count(*) AS BIGINT) AS n, avg(x) AS x_mean, CAST(sum(x) AS DOUBLE) AS x_sum, CAST(sum(x*x) AS DOUBLE) AS x_sum_sq,
       avg(y) AS y_mean, CAST(sum(y) AS DOUBLE) AS y_sum, CAST(sum(y*y) AS DOUBLE) AS y_sum_sq, CAST(sum(x*y) AS DOUBLE) AS xy_sum
FROM pairs),
f AS (
    SELECT *, (n * xy_sum - x_sum * y_sum) / NULLIF(n * x_sum_sq - x_sum * x_sum, 0) AS slope,
           (n * x_sum_sq - x_sum * x_sum) * (n * y_sum_sq - y_sum * y_sum) AS radicand
    FROM m
)
SELECT n, x_mean, x_sum, x_sum_sq, y_mean, y_sum, y_sum_sq, xy_sum, slope, y_mean - slope * x_mean AS intercept,
       'Y = ' || CAST(CAST(slope AS DECIMAL(38,6)) AS VARCHAR) || 'X + ' || CAST(CAST(y_mean - slope * x_mean AS DECIMAL(38,6)) AS VARCHAR) AS equation,
       round((n * xy_sum - x_sum * y_sum) / CASE WHEN radicand > 0 THEN sqrt(radicand) END, 3) AS correlation
FROM f
