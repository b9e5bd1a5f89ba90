WITH t AS (
    SELECT DISTINCT license_id, status_year, upper(trim(p)) AS license_type
    FROM (SELECT license_id, status_year, unnest(string_split(license_types, ',')) AS p FROM business_licenses WHERE license_types IS NOT NULL)
)
SELECT license_type, status_year, CAST(count(DISTINCT license_id) AS BIGINT) AS licenses FROM t WHERE length(license_type) > 0 GROUP BY ALL
