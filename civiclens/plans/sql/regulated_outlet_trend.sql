SELECT upper(rtrim(community)) AS community, status_year, CAST(count(*) AS BIGINT) AS outlets,
       CAST(count(*) FILTER (WHERE upper(license_types) LIKE '%CANNABIS%') AS BIGINT) AS cannabis
FROM business_licenses
WHERE community IS NOT NULL AND status_year IS NOT NULL
  AND (upper(license_types) LIKE '%LIQUOR%' OR upper(license_types) LIKE '%ALCOHOL%' OR upper(license_types) LIKE '%CANNABIS%')
GROUP BY ALL
