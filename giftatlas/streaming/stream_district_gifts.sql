SELECT sub_id, person_key, recipient_id, cmte_nm, amount, gift_date
FROM reported_gifts JOIN home_zips USING (zip5) JOIN committee_names USING (cycle, recipient_id) WHERE cycle = 2020
