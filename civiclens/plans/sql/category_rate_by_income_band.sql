WITH crime AS (
    SELECT DISTINCT stat_id, upper(rtrim(community)) AS community, category, crime_count, crime_year
    FROM crime_stats
),
pop AS (
    SELECT community, population FROM (
        SELECT upper(rtrim(community)) AS community, population,
               row_number() OVER (PARTITION BY upper(rtrim(community)), year(census_date) ORDER BY record_id DESC) AS rn
        FROM population_history WHERE community IS NOT NULL AND year(census_date) = 2016
    ) WHERE rn = 1 AND population IS NOT NULL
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
),
members AS (SELECT p.community, p.population, c.income_band FROM pop p JOIN census c USING (community)),
bands AS (
    SELECT income_band, CAST(count(*) AS BIGINT) AS communities, CAST(sum(population) AS BIGINT) AS population
    FROM members GROUP BY income_band
),
per_band AS (
    SELECT m.income_band, cr.category, CAST(sum(cr.crime_count) AS BIGINT) AS incident_count
    FROM crime cr JOIN members m USING (community)
    WHERE cr.crime_year = 2016
    GROUP BY m.income_band, cr.category
)
SELECT pb.income_band, pb.category, b.communities, b.population, pb.incident_count,
       CAST(pb.incident_count AS DOUBLE) * 100000 / NULLIF(b.population, 0) AS pooled_rate,
       CAST(pb.incident_count AS DOUBLE) * 100 / NULLIF(sum(pb.incident_count) OVER (PARTITION BY pb.income_band), 0) AS share_pct
FROM per_band pb JOIN bands b ON pb.income_band IS NOT DISTINCT FROM b.income_band
