WITH crime AS (
    SELECT DISTINCT stat_id, upper(rtrim(community)) AS community, crime_count, crime_year
    FROM crime_stats
),
pop AS (
    SELECT community, year, population FROM (
        SELECT upper(rtrim(community)) AS community, CAST(year(census_date) AS INTEGER) AS year, population,
               row_number() OVER (PARTITION BY upper(rtrim(community)), year(census_date) ORDER BY record_id DESC) AS rn
        FROM population_history WHERE community IS NOT NULL
    ) WHERE rn = 1
),
yr AS (
    SELECT c.year, c.community, c.incident_count, p.population
    FROM (SELECT community, crime_year AS year, CAST(sum(crime_count) AS BIGINT) AS incident_count
          FROM crime WHERE community IS NOT NULL AND crime_year BETWEEN 2012 AND 2019 GROUP BY ALL) c
    JOIN pop p USING (community, year)
    WHERE p.population IS NOT NULL
),
census AS (
    SELECT community,
           CASE WHEN median_income > 0 AND median_income < 84705 THEN 'low'
                WHEN median_income > 84705 AND median_income < 112016 THEN 'medium'
                WHEN median_income > 112016 THEN 'high' END AS income_band
    FROM (
        SELECT upper(rtrim(community)) AS community, median_income,
               row_number() OVER (PARTITION BY upper(rtrim(community)) ORDER BY census_id) AS rn
        FROM community_census WHERE community IS NOT NULL
    ) WHERE rn = 1
)
SELECT c.income_band, CAST(y.year AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS communities,
       CAST(sum(y.population) AS BIGINT) AS population, CAST(sum(y.incident_count) AS BIGINT) AS incident_count,
       CAST(sum(y.incident_count) AS DOUBLE) * 100000 / NULLIF(sum(y.population), 0) AS pooled_rate
FROM yr y JOIN census c USING (community)
GROUP BY c.income_band, y.year
