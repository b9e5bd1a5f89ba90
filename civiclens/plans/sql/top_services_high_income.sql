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
, cnt AS (SELECT community, service_name, count(*) AS request_count FROM req WHERE community IS NOT NULL GROUP BY ALL),
win AS (SELECT c.* FROM cnt c JOIN (SELECT community, max(request_count) AS mx FROM cnt GROUP BY 1) m
        ON c.community = m.community AND c.request_count = m.mx)
SELECT service_name, CAST(sum(request_count) AS BIGINT) AS request_count
FROM win JOIN census c USING (community) WHERE c.income_band = 'high'
GROUP BY service_name ORDER BY request_count DESC
