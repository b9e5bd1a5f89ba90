WITH req AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT * REPLACE (upper(rtrim(community)) AS community),
               row_number() OVER (PARTITION BY request_id ORDER BY updated_at DESC) AS rn
        FROM service_requests
    ) WHERE rn = 1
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
, v AS (SELECT community, count(DISTINCT request_id) AS y FROM req WHERE community IS NOT NULL GROUP BY 1),
pairs AS (SELECT CAST(c.household_count AS HUGEINT) AS x, CAST(v.y AS HUGEINT) AS y FROM v JOIN census c USING (community) WHERE c.household_count IS NOT NULL),
m AS (SELECT count(*) AS n, sum(x) AS sx, sum(y) AS sy, sum(x*x) AS sxx, sum(y*y) AS syy, sum(x*y) AS sxy FROM pairs),
f AS (SELECT n, CAST(n * sxy - sx * sy AS DOUBLE) AS num, CAST(n * sxx - sx * sx AS DOUBLE) * CAST(n * syy - sy * sy AS DOUBLE) AS rad FROM m)
SELECT CAST(n AS BIGINT) AS n, CASE WHEN n >= 2 THEN round(num / CASE WHEN rad > 0 THEN sqrt(rad) END, 2) END AS correlation FROM f
