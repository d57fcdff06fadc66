SELECT geo_id, district_geom FROM districts WHERE state_fips_code = '36' AND district_fips_code = '07'
