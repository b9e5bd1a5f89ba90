WITH crime AS (
    SELECT DISTINCT stat_id, sector, upper(rtrim(community)) AS community, lower(group_category) AS group_category,
           category, crime_count, resident_count, crime_year, crime_month, loaded_at
    FROM crime_stats
)
, c AS (
    SELECT community, crime_year, CAST(coalesce(sum(crime_count) FILTER (WHERE group_category = 'crime'), 0) AS BIGINT) AS crime_count,
           CAST(coalesce(sum(crime_count) FILTER (WHERE group_category = 'disorder'), 0) AS BIGINT) AS disorder_count
    FROM crime WHERE community IS NOT NULL GROUP BY ALL
)
SELECT *, CAST(disorder_count AS DOUBLE) / NULLIF(crime_count, 0) AS ratio FROM c
