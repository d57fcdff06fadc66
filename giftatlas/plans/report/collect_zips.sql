SELECT geo_id, list(zip5 ORDER BY zip5) AS zip_code_list FROM crosswalk GROUP BY geo_id
