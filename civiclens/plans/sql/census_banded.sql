SELECT census_id, upper(rtrim(community)) AS community, household_count, mean_income, median_income, residents_over_15,
       non_edu_pct, post_sec_pct, uni_pct,
       CASE WHEN median_income > 0 AND median_income < 84705 THEN 'low'
            WHEN median_income > 84705 AND median_income < 112016 THEN 'medium'
            WHEN median_income > 112016 THEN 'high' END AS income_band
FROM community_census
