SELECT geo_id, zip5 AS zip_code, count(sub_id) AS row_count
FROM crosswalk LEFT JOIN gift_rows USING (zip5) GROUP BY geo_id, zip5
