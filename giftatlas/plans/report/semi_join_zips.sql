SELECT cycle, sub_id, zip_code, amount FROM gift_rows JOIN home_zips USING (zip5)
