WITH crime AS (
    SELECT DISTINCT stat_id, sector, upper(rtrim(community)) AS community, lower(group_category) AS group_category,
           category, crime_count, resident_count, crime_year, crime_month, loaded_at
    FROM crime_stats
)
, r AS (
    SELECT crime_year, crime_month, crime_count,
           epoch_us(loaded_at) - epoch_us(make_timestamptz(crime_year + CASE WHEN crime_month = 12 THEN 1 ELSE 0 END, crime_month % 12 + 1, 1, 0, 0, 0, 'UTC')) AS d
    FROM crime
)
SELECT crime_year, crime_month, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE d > 30 * 86400 * 1000000::BIGINT) AS BIGINT) AS late_rows,
       CAST(coalesce(sum(crime_count) FILTER (WHERE d > 30 * 86400 * 1000000::BIGINT), 0) AS BIGINT) AS late_count,
       CAST(floor(max(d) / (86400 * 1000000.0)) AS BIGINT) AS max_delay_days
FROM r GROUP BY ALL
