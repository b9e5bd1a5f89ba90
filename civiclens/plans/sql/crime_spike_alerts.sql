WITH monthly AS (
WITH crime AS (
    SELECT DISTINCT stat_id, sector, upper(rtrim(community)) AS community, lower(group_category) AS group_category,
           category, crime_count, resident_count, crime_year, crime_month, loaded_at
    FROM crime_stats
)
, m AS (
    SELECT community, crime_year * 12 + crime_month - 1 AS mi, CAST(coalesce(sum(crime_count), 0) AS BIGINT) AS month_count
    FROM crime WHERE group_category = 'crime' AND community IS NOT NULL GROUP BY ALL
),
s AS (SELECT community, unnest(range(min(mi), 2019 * 12 + 12)) AS mi FROM m GROUP BY 1),
f AS (SELECT s.community, s.mi, coalesce(m.month_count, 0) AS month_count FROM s LEFT JOIN m USING (community, mi))
SELECT community, CAST(mi // 12 AS INTEGER) AS crime_year, CAST(mi % 12 + 1 AS INTEGER) AS crime_month, CAST(month_count AS BIGINT) AS month_count,
       CAST(sum(month_count) OVER (PARTITION BY community ORDER BY mi ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS BIGINT) AS trailing_12
FROM f
),
judged AS (
  SELECT community, crime_year, crime_month, month_count,
         count(*) OVER w AS n, CAST(sum(month_count) OVER w AS HUGEINT) AS s,
         CAST(sum(month_count * month_count) OVER w AS HUGEINT) AS q
  FROM monthly
  WINDOW w AS (PARTITION BY community ORDER BY crime_year, crime_month ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING))
SELECT community, crime_year, crime_month, month_count, s / 12 AS expected,
       sqrt((12 * q - s * s) / 132) AS deviation,
       CASE WHEN 12 * q > s * s THEN (month_count - s / 12) / sqrt((12 * q - s * s) / 132) END AS z_score
FROM judged
WHERE n = 12 AND 12 * month_count > s AND 11 * (12 * month_count - s) * (12 * month_count - s) > 108 * (12 * q - s * s)
