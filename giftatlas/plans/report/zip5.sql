SELECT cycle, sub_id, zip_code, zip5 FROM gift_rows
