FROM (SELECT DISTINCT geo_id, person_key FROM gift_rows JOIN crosswalk USING (zip5))
JOIN report_rows USING (person_key)
WHERE number_of_donations_2020 IS NOT NULL
