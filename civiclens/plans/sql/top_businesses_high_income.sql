WITH census AS (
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
, lic AS (
    SELECT upper(rtrim(community)) AS community, license_types, count(*) AS n FROM business_licenses
    WHERE status_year = 2016 AND community IS NOT NULL GROUP BY ALL
),
win AS (SELECT l.* FROM lic l JOIN (SELECT community, max(n) AS mx FROM lic GROUP BY 1) m ON l.community = m.community AND l.n = m.mx)
SELECT license_types AS license_type, CAST(sum(n) AS BIGINT) AS business_count
FROM win JOIN census c USING (community) WHERE c.income_band = 'high'
GROUP BY license_types ORDER BY business_count DESC
