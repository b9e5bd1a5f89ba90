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
ir AS (
    SELECT c.stat_id, c.community, c.group_category, c.category, c.crime_year, c.crime_count, p.population,
           CAST(c.crime_count AS DOUBLE) * 100000 / NULLIF(p.population, 0) AS rate
    FROM crime c JOIN (SELECT community, population FROM pop WHERE year = 2016) p USING (community)
    WHERE c.community IS NOT NULL
),
totals AS (
    SELECT community, round(CAST(sum(crime_count) AS DOUBLE) * 10000000 / NULLIF(any_value(population), 0)) / 100 AS crime_rate,
           CAST(sum(crime_count) AS DOUBLE) * 100000 / NULLIF(any_value(population), 0) AS raw_rate
    FROM ir GROUP BY community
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
SELECT t.community, t.crime_rate, c.uni_pct
FROM totals t JOIN census c USING (community)
ORDER BY t.crime_rate DESC NULLS LAST
