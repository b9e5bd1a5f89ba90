WITH crime AS (
    SELECT DISTINCT stat_id, sector, upper(rtrim(community)) AS community, lower(group_category) AS group_category,
           category, crime_count, resident_count, crime_year, crime_month, loaded_at
    FROM crime_stats
)
, c AS (
    SELECT community, category, CAST(sum(crime_count) AS BIGINT) AS category_count FROM crime
    WHERE crime_year = 2016 AND community IS NOT NULL AND crime_count IS NOT NULL GROUP BY ALL
)
SELECT *, CAST(sum(category_count) OVER (PARTITION BY community) AS BIGINT) AS community_count,
       CAST(category_count AS DOUBLE) / NULLIF(sum(category_count) OVER (PARTITION BY community), 0) AS share
FROM c
