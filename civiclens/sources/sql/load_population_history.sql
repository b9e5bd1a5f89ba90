SELECT community, year, record_id, population, dwelling_count FROM (
    SELECT upper(rtrim(community)) AS community, CAST(year(census_date) AS INTEGER) AS year, record_id, population, dwelling_count,
           row_number() OVER (PARTITION BY upper(rtrim(community)), year(census_date) ORDER BY record_id DESC) AS rn
    FROM population_history WHERE coalesce(population >= 0, true)
) WHERE rn = 1
