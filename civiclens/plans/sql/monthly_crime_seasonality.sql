WITH crime AS (
    SELECT DISTINCT stat_id, sector, upper(rtrim(community)) AS community, lower(group_category) AS group_category,
           category, crime_count, resident_count, crime_year, crime_month, loaded_at
    FROM crime_stats
)
, m AS (SELECT crime_year, crime_month, group_category AS "group", CAST(coalesce(sum(crime_count), 0) AS BIGINT) AS total FROM crime GROUP BY ALL)
SELECT *, CAST(total AS DOUBLE) / NULLIF(sum(total) OVER (PARTITION BY crime_year, "group"), 0) AS year_share FROM m
