WITH crime AS (
    SELECT DISTINCT stat_id, lower(group_category) AS group_category, category, crime_count, crime_year
    FROM crime_stats
),
per_year AS (
    SELECT group_category, category, crime_year AS year, CAST(sum(crime_count) AS BIGINT) AS incidents
    FROM crime GROUP BY ALL
)
SELECT a.group_category, a.category, a.year, a.incidents, b.incidents AS prior_incidents,
       CAST(a.incidents - b.incidents AS DOUBLE) * 100 / NULLIF(b.incidents, 0) AS change_pct
FROM per_year a
LEFT JOIN per_year b
  ON a.group_category IS NOT DISTINCT FROM b.group_category AND a.category = b.category AND b.year = a.year - 1
