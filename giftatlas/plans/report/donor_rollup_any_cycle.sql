FROM report_rows WHERE person_key IN (SELECT person_key FROM gift_rows JOIN home_zips USING (zip5))
