WITH crime AS (
    SELECT DISTINCT stat_id, sector, upper(rtrim(community)) AS community, lower(group_category) AS group_category,
           category, crime_count, resident_count, crime_year, crime_month, loaded_at
    FROM crime_stats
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
, t AS (
    SELECT community, category, sum(crime_count) AS total FROM crime
    WHERE crime_year = 2016 AND group_category = 'crime' AND community IS NOT NULL AND crime_count IS NOT NULL GROUP BY ALL
),
w AS (SELECT t.* FROM t JOIN (SELECT community, max(total) AS mx FROM t GROUP BY 1) m ON t.community = m.community AND t.total = m.mx)
SELECT c.sector, w.category, CAST(sum(w.total) AS BIGINT) AS crime_count, CAST(count(*) AS BIGINT) AS communities
FROM w JOIN census c USING (community) WHERE c.sector IS NOT NULL GROUP BY ALL
