SELECT geo_id, state_fips_code, district_fips_code, count(zip5) AS zip_count,
    coalesce(list(zip5 ORDER BY zip5) FILTER (zip5 IS NOT NULL), []) AS zip_code_list
FROM districts LEFT JOIN crosswalk USING (geo_id) GROUP BY geo_id, state_fips_code, district_fips_code
