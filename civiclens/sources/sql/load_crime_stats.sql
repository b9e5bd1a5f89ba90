WITH crime AS (
    SELECT DISTINCT stat_id, sector, upper(rtrim(community)) AS community, lower(group_category) AS group_category,
           category, crime_count, resident_count, crime_year, crime_month, loaded_at
    FROM crime_stats
)
SELECT * FROM crime WHERE coalesce(crime_count >= 0, true)
