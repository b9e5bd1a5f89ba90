WITH req AS (
    SELECT request_id, upper(rtrim(community)) AS community, service_name FROM (
        SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY updated_at DESC) AS rn
        FROM service_requests
    ) WHERE rn = 1
),
census AS (
    SELECT community,
           CASE WHEN median_income > 0 AND median_income < 84705 THEN 'low'
                WHEN median_income > 84705 AND median_income < 112016 THEN 'medium'
                WHEN median_income > 112016 THEN 'high' END AS income_band
    FROM (
        SELECT upper(rtrim(community)) AS community, median_income,
               row_number() OVER (PARTITION BY upper(rtrim(community)) ORDER BY census_id) AS rn
        FROM community_census WHERE community IS NOT NULL
    ) WHERE rn = 1
),
per_band AS (
    SELECT c.income_band, r.service_name, CAST(count(*) AS BIGINT) AS requests
    FROM req r JOIN census c USING (community)
    GROUP BY c.income_band, r.service_name
)
SELECT income_band, service_name, requests,
       CAST(requests AS DOUBLE) * 100 / sum(requests) OVER (PARTITION BY income_band) AS share_pct
FROM per_band
