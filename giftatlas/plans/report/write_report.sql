FROM report_rows
WHERE number_of_donations_2020 IS NOT NULL AND left(person_key, 5) IN (FROM home_zips)
