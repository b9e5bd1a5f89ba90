WITH req AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT * REPLACE (upper(rtrim(community)) AS community),
               row_number() OVER (PARTITION BY request_id ORDER BY updated_at DESC) AS rn
        FROM service_requests
    ) WHERE rn = 1
),
crime AS (
    SELECT DISTINCT stat_id, upper(rtrim(community)) AS community, lower(group_category) AS group_category,
           crime_count, crime_year
    FROM crime_stats
),
dis AS (
    SELECT community, CAST(year(requested_at AT TIME ZONE 'UTC') AS INTEGER) AS year, count(*) AS d FROM req
    WHERE community IS NOT NULL AND year(requested_at AT TIME ZONE 'UTC') BETWEEN 2012 AND 2019
      AND service_name IN ('Bylaw - Long Grass and Weeds', 'Bylaw - Unsightly Property', 'Bylaw - Snow and Ice on Sidewalk',
    'Bylaw - Noise Complaint', 'Bylaw - Abandoned Vehicle', 'Bylaw - Illegal Dumping', 'Bylaw - Property Standards',
    'Bylaw - Graffiti Concerns', 'Streets - Traffic Signal Repair', 'Streets - Streetlight Repair',
    'Streets - Pedestrian Signal Repair')
    GROUP BY ALL
),
cr AS (
    SELECT community, crime_year AS year, sum(crime_count) AS c FROM crime
    WHERE community IS NOT NULL AND group_category = 'crime' AND crime_year BETWEEN 2012 AND 2019
    GROUP BY ALL
),
panel AS (SELECT community, year, d, c FROM dis JOIN cr USING (community, year)),
pairs AS (
    SELECT CAST(p.d - a.d AS HUGEINT) AS x, CAST(b.c - p.c AS HUGEINT) AS y
    FROM panel p
    JOIN panel a ON a.community = p.community AND a.year = p.year - 1
    JOIN panel b ON b.community = p.community AND b.year = p.year + 1
    WHERE p.c IS NOT NULL AND b.c IS NOT NULL
),
m AS (SELECT CAST(count(*) AS BIGINT) AS n, avg(x) AS x_mean, CAST(sum(x) AS DOUBLE) AS x_sum, CAST(sum(x*x) AS DOUBLE) AS x_sum_sq,
       avg(y) AS y_mean, CAST(sum(y) AS DOUBLE) AS y_sum, CAST(sum(y*y) AS DOUBLE) AS y_sum_sq, CAST(sum(x*y) AS DOUBLE) AS xy_sum
FROM pairs),
f AS (
    SELECT *, (n * xy_sum - x_sum * y_sum) / NULLIF(n * x_sum_sq - x_sum * x_sum, 0) AS slope,
           (n * x_sum_sq - x_sum * x_sum) * (n * y_sum_sq - y_sum * y_sum) AS radicand
    FROM m
)
SELECT n, x_mean, x_sum, x_sum_sq, y_mean, y_sum, y_sum_sq, xy_sum, slope, y_mean - slope * x_mean AS intercept,
       'Y = ' || CAST(CAST(slope AS DECIMAL(38,6)) AS VARCHAR) || 'X + ' || CAST(CAST(y_mean - slope * x_mean AS DECIMAL(38,6)) AS VARCHAR) AS equation,
       round((n * xy_sum - x_sum * y_sum) / CASE WHEN radicand > 0 THEN sqrt(radicand) END, 2) AS correlation
FROM f
