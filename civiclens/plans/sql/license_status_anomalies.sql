SELECT upper(rtrim(community)) AS community, status_year,
       CAST(count(*) AS BIGINT) AS licenses,
       CAST(count(*) FILTER (WHERE upper(trim(status)) IN ('LICENSED', 'RENEWAL LICENSED')
                               AND year(expiry_date) < status_year) AS BIGINT) AS licensed_after_expiry,
       CAST(count(*) FILTER (WHERE expiry_date < first_issued) AS BIGINT) AS expiry_before_issue,
       CAST(count(*) FILTER (WHERE expiry_date IS NULL) AS BIGINT) AS missing_expiry
FROM business_licenses
GROUP BY ALL
