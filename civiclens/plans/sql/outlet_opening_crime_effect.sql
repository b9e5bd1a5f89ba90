WITH crime AS (
    SELECT upper(rtrim(community)) AS community, crime_year * 12 + crime_month AS m, coalesce(crime_count, 0) AS n
    FROM (SELECT DISTINCT ON (stat_id) * FROM crime_stats)
    WHERE lower(group_category) = 'crime' AND community IS NOT NULL AND crime_year BETWEEN 2012 AND 2019
), openings AS (
    SELECT upper(rtrim(community)) AS community, year(first_issued) * 12 + month(first_issued) AS m
    FROM business_licenses
    WHERE community IS NOT NULL AND regexp_matches(upper(license_types), 'LIQUOR|ALCOHOL|CANNABIS')
), pairs AS (
    SELECT k AS months_after, community, m + k AS m FROM openings CROSS JOIN range(-12, 13) t(k)
    WHERE m + k BETWEEN 2012 * 12 + 1 AND 2019 * 12 + 12
), counted AS (
    SELECT months_after, coalesce(c.n, 0) AS crimes, coalesce(t.n * y.n / nullif((SELECT sum(n) FROM crime), 0), 0) AS expected
    FROM pairs
    LEFT JOIN (SELECT community, m, sum(n) AS n FROM crime GROUP BY ALL) c USING (community, m)
    LEFT JOIN (SELECT community, sum(n) AS n FROM crime GROUP BY ALL) t USING (community)
    LEFT JOIN (SELECT m, sum(n) AS n FROM crime GROUP BY ALL) y USING (m)
)
SELECT k::INTEGER AS months_after, count(crimes) AS openings, coalesce(sum(crimes), 0)::BIGINT AS crime_count,
    coalesce(sum(expected), 0)::DOUBLE AS expected_count, sum(crimes)::DOUBLE / nullif(sum(expected), 0) AS ratio
FROM range(-12, 13) t(k) LEFT JOIN counted ON months_after = k
GROUP BY k
