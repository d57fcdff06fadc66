SELECT cycle, person_key, sub_id, amount, cmte_nm, top_k FROM itemised_gifts WHERE person_key IS NOT NULL
