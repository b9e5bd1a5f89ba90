WITH crime AS (
    SELECT DISTINCT stat_id, upper(rtrim(community)) AS community, crime_count, crime_year FROM crime_stats
),
pop AS (
    SELECT community, year, population FROM (
        SELECT upper(rtrim(community)) AS community, CAST(year(census_date) AS INTEGER) AS year, population,
               row_number() OVER (PARTITION BY upper(rtrim(community)), year(census_date) ORDER BY record_id DESC) AS rn
        FROM population_history WHERE community IS NOT NULL
    ) WHERE rn = 1
),
census AS (
    SELECT community, sector FROM (
        SELECT upper(rtrim(community)) AS community, sector,
               row_number() OVER (PARTITION BY upper(rtrim(community)) ORDER BY census_id) AS rn
        FROM community_census WHERE community IS NOT NULL
    ) WHERE rn = 1
),
yr AS (
    SELECT c.community, CAST(c.year AS INTEGER) AS year, c.incident_count, p.population
    FROM (SELECT community, crime_year AS year, sum(crime_count) AS incident_count
          FROM crime WHERE community IS NOT NULL AND crime_year BETWEEN 2012 AND 2019 GROUP BY ALL) c
    JOIN pop p USING (community, year)
),
s AS (
    SELECT c.sector, y.year, count(*) AS communities,
           sum(y.incident_count) FILTER (WHERE y.population IS NOT NULL AND y.incident_count IS NOT NULL) AS incident_count,
           sum(y.population) FILTER (WHERE y.population IS NOT NULL AND y.incident_count IS NOT NULL) AS population
    FROM yr y JOIN census c USING (community) WHERE c.sector IS NOT NULL GROUP BY ALL
)
SELECT sector, year, CAST(communities AS BIGINT) AS communities, CAST(incident_count AS BIGINT) AS incident_count,
       CAST(population AS BIGINT) AS population, CAST(incident_count AS DOUBLE) * 100000 / NULLIF(population, 0) AS pooled_rate
FROM s
