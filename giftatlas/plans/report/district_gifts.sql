SELECT cycle, sub_id, person_key, name, amount, recipient_id, cmte_nm, occupation, employer
FROM itemised_gifts JOIN home_zips USING (zip5)
