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
cat_totals AS (
    SELECT community, category, CAST(sum(crime_count) AS BIGINT) AS total, any_value(population) AS population
    FROM ir WHERE group_category = 'crime' AND rate IS NOT NULL GROUP BY community, category
),
dominant AS (
    SELECT t.* FROM cat_totals t
    JOIN (SELECT community, max(total) AS mx FROM cat_totals GROUP BY community) m
      ON t.community = m.community AND t.total = m.mx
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
),
yr AS (
    SELECT CAST(c.year AS INTEGER) AS year, c.community, c.incident_count, p.population,
           CAST(round(CAST(c.incident_count AS DOUBLE) * 100000 / NULLIF(p.population, 0)) AS BIGINT) AS crime_rate
    FROM (SELECT community, crime_year AS year, CAST(sum(crime_count) AS BIGINT) AS incident_count
          FROM crime WHERE community IS NOT NULL AND crime_year BETWEEN 2012 AND 2016 GROUP BY ALL) c
    JOIN pop p USING (community, year)
)
SELECT d.community, c.income_band, d.category,
       round(CAST(d.total AS DOUBLE) * 10000000 / NULLIF(d.population, 0)) / 100 AS category_rate, y.crime_rate
FROM dominant d JOIN census c USING (community) JOIN (SELECT community, crime_rate FROM yr WHERE year = 2016) y USING (community)
WHERE c.income_band = 'high'
ORDER BY d.category
