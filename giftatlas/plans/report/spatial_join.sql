SELECT geo_id, zip5 AS zip_code FROM crosswalk
