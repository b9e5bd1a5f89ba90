WITH lic AS (
    SELECT upper(rtrim(community)) AS community, status_year, license_id FROM business_licenses
    WHERE community IS NOT NULL AND status_year IN (2015, 2016)
),
c AS (
    SELECT community,
           CASE WHEN count(*) FILTER (WHERE status_year = 2015) > 0 THEN count(license_id) FILTER (WHERE status_year = 2015) END AS count_before,
           CASE WHEN count(*) FILTER (WHERE status_year = 2016) > 0 THEN count(license_id) FILTER (WHERE status_year = 2016) END AS count_after
    FROM lic GROUP BY community
)
SELECT community, CAST(count_before AS BIGINT) AS count_before, CAST(count_after AS BIGINT) AS count_after,
       (count_after - count_before) * 100.0::DOUBLE / NULLIF(count_before, 0) AS change_pct
FROM c
