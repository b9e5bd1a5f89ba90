SELECT * REPLACE (upper(rtrim(community)) AS community) FROM community_census
WHERE upper(rtrim(community)) IS NOT NULL AND length(upper(rtrim(community))) > 0
  AND NOT coalesce(household_count < 0 OR mean_income < 0 OR median_income < 0 OR residents_over_15 < 0
      OR non_edu_pct < 0 OR non_edu_pct > 100 OR post_sec_pct < 0 OR post_sec_pct > 100 OR uni_pct < 0 OR uni_pct > 100, false)
