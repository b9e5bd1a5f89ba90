WITH pop AS (
    SELECT community, year, population FROM (
        SELECT upper(rtrim(community)) AS community, CAST(year(census_date) AS INTEGER) AS year, population,
               row_number() OVER (PARTITION BY upper(rtrim(community)), year(census_date) ORDER BY record_id DESC) AS rn
        FROM population_history WHERE community IS NOT NULL
    ) WHERE rn = 1
),
c AS (
    SELECT upper(rtrim(community)) AS community, status_year AS year, CAST(count(license_id) AS BIGINT) AS licenses
    FROM business_licenses
    WHERE community IS NOT NULL AND status_year IS NOT NULL
    GROUP BY ALL
)
SELECT community, year, licenses, p.population,
       CAST(licenses AS DOUBLE) * 100000 / NULLIF(p.population, 0) AS rate
FROM c JOIN pop p USING (community, year)
