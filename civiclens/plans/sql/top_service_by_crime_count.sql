WITH req AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT * REPLACE (upper(rtrim(community)) AS community),
               row_number() OVER (PARTITION BY request_id ORDER BY updated_at DESC) AS rn
        FROM service_requests
    ) WHERE rn = 1
),
crime AS (
    SELECT DISTINCT stat_id, sector, upper(rtrim(community)) AS community, lower(group_category) AS group_category,
           category, crime_count, resident_count, crime_year, crime_month, loaded_at
    FROM crime_stats
)
, inc AS (
    SELECT community, CAST(sum(crime_count) AS BIGINT) AS incident_count FROM crime
    WHERE crime_year = 2016 AND community IS NOT NULL GROUP BY 1
),
cnt AS (SELECT community, service_name, count(*) AS request_count FROM req WHERE community IS NOT NULL GROUP BY ALL),
win AS (SELECT c.* FROM cnt c JOIN (SELECT community, max(request_count) AS mx FROM cnt GROUP BY 1) m
        ON c.community = m.community AND c.request_count = m.mx),
pairs AS (SELECT DISTINCT service_name, agency FROM service_requests)
SELECT w.community, i.incident_count, w.service_name, p.agency, CAST(w.request_count AS BIGINT) AS request_count
FROM win w JOIN inc i USING (community) JOIN pairs p USING (service_name)
ORDER BY i.incident_count DESC NULLS LAST
