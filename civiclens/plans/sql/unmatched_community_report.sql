WITH names AS (SELECT DISTINCT upper(rtrim(community)) AS community FROM community_census WHERE community IS NOT NULL),
facts AS (
    SELECT 'crime_stats' AS source, upper(rtrim(community)) AS community FROM crime_stats
    UNION ALL SELECT 'business_licenses', upper(rtrim(community)) FROM business_licenses
    UNION ALL SELECT 'service_requests', upper(rtrim(community)) FROM service_requests
)
SELECT source, community, CAST(count(*) AS BIGINT) AS rows FROM facts
WHERE community IS NOT NULL AND community NOT IN (SELECT community FROM names)
GROUP BY ALL
