FROM report_rows WHERE number_of_donations_2020 IS NOT NULL
