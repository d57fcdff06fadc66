FROM cycles_side_by_side WHERE number_of_donations_2020 IS NOT NULL
