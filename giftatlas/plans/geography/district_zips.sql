SELECT zip5 AS zip_code FROM home_zips
