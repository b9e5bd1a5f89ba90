SELECT license_id, trade_name, upper(rtrim(community)) AS community, license_types,
       coalesce(list_filter(list_transform(string_split(license_types, ','), lambda p: upper(trim(p))), lambda p: length(p) > 0), []) AS license_type_list,
       status, status_year, first_issued, expiry_date
FROM business_licenses
