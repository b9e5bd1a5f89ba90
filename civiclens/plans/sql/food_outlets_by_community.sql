WITH names AS (SELECT DISTINCT upper(rtrim(community)) AS community FROM community_census WHERE community IS NOT NULL),
f AS (SELECT upper(rtrim(community)) AS community, count(*) AS n FROM business_licenses
      WHERE upper(license_types) LIKE '%FOOD%' OR upper(license_types) LIKE '%RESTAURANT%' GROUP BY 1)
SELECT community, CAST(coalesce(n, 0) AS BIGINT) AS outlet_count FROM names LEFT JOIN f USING (community)
