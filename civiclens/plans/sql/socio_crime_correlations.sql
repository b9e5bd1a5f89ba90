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
),
census AS (
    SELECT * EXCLUDE (rn),
           CASE WHEN median_income > 0 AND median_income < 84705 THEN 'low'
                WHEN median_income > 84705 AND median_income < 112016 THEN 'medium'
                WHEN median_income > 112016 THEN 'high' END AS income_band
    FROM (
        SELECT * REPLACE (upper(rtrim(community)) AS community),
               row_number() OVER (PARTITION BY upper(rtrim(community)) ORDER BY census_id) AS rn
        FROM community_census WHERE community IS NOT NULL
    ) WHERE rn = 1
)
, r AS (SELECT y.crime_rate, c.* FROM yr y JOIN census c USING (community) WHERE y.year = 2016),
m AS (
    SELECT 'household_count' AS measure, count(*) AS n, sum(x) AS sx, sum(y) AS sy, sum(x*x) AS sxx, sum(y*y) AS syy, sum(x*y) AS sxy
    FROM (SELECT CAST(household_count AS DOUBLE) AS x, CAST(crime_rate AS DOUBLE) AS y FROM r WHERE household_count IS NOT NULL AND crime_rate IS NOT NULL)
    UNION ALL
    SELECT 'mean_income' AS measure, count(*) AS n, sum(x) AS sx, sum(y) AS sy, sum(x*x) AS sxx, sum(y*y) AS syy, sum(x*y) AS sxy
    FROM (SELECT CAST(mean_income AS DOUBLE) AS x, CAST(crime_rate AS DOUBLE) AS y FROM r WHERE mean_income IS NOT NULL AND crime_rate IS NOT NULL)
    UNION ALL
    SELECT 'median_income' AS measure, count(*) AS n, sum(x) AS sx, sum(y) AS sy, sum(x*x) AS sxx, sum(y*y) AS syy, sum(x*y) AS sxy
    FROM (SELECT CAST(median_income AS DOUBLE) AS x, CAST(crime_rate AS DOUBLE) AS y FROM r WHERE median_income IS NOT NULL AND crime_rate IS NOT NULL)
    UNION ALL
    SELECT 'residents_over_15' AS measure, count(*) AS n, sum(x) AS sx, sum(y) AS sy, sum(x*x) AS sxx, sum(y*y) AS syy, sum(x*y) AS sxy
    FROM (SELECT CAST(residents_over_15 AS DOUBLE) AS x, CAST(crime_rate AS DOUBLE) AS y FROM r WHERE residents_over_15 IS NOT NULL AND crime_rate IS NOT NULL)
    UNION ALL
    SELECT 'non_edu_pct' AS measure, count(*) AS n, sum(x) AS sx, sum(y) AS sy, sum(x*x) AS sxx, sum(y*y) AS syy, sum(x*y) AS sxy
    FROM (SELECT CAST(non_edu_pct AS DOUBLE) AS x, CAST(crime_rate AS DOUBLE) AS y FROM r WHERE non_edu_pct IS NOT NULL AND crime_rate IS NOT NULL)
    UNION ALL
    SELECT 'post_sec_pct' AS measure, count(*) AS n, sum(x) AS sx, sum(y) AS sy, sum(x*x) AS sxx, sum(y*y) AS syy, sum(x*y) AS sxy
    FROM (SELECT CAST(post_sec_pct AS DOUBLE) AS x, CAST(crime_rate AS DOUBLE) AS y FROM r WHERE post_sec_pct IS NOT NULL AND crime_rate IS NOT NULL)
    UNION ALL
    SELECT 'uni_pct' AS measure, count(*) AS n, sum(x) AS sx, sum(y) AS sy, sum(x*x) AS sxx, sum(y*y) AS syy, sum(x*y) AS sxy
    FROM (SELECT CAST(uni_pct AS DOUBLE) AS x, CAST(crime_rate AS DOUBLE) AS y FROM r WHERE uni_pct IS NOT NULL AND crime_rate IS NOT NULL)
)
SELECT measure, CAST(n AS BIGINT) AS n,
       CASE WHEN n >= 2 AND (n * sxx - sx * sx) * (n * syy - sy * sy) > 0
            THEN (n * sxy - sx * sy) / sqrt((n * sxx - sx * sx) * (n * syy - sy * sy)) END AS correlation
FROM m
