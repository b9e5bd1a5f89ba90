SELECT census_id, upper(rtrim(community)) AS community, uni_pct,
       CASE WHEN uni_pct > 0 AND uni_pct < 30 THEN 'low' WHEN uni_pct > 30 AND uni_pct < 60 THEN 'middle'
            WHEN uni_pct > 60 AND uni_pct < 100 THEN 'high' END AS education_band
FROM community_census
