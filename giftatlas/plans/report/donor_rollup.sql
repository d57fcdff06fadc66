FROM report_rows
WHERE number_of_donations_2020 IS NOT NULL
    AND person_key IN (SELECT person_key FROM gift_rows JOIN home_zips USING (zip5))
