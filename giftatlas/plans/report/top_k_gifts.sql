SELECT cycle, person_key, top_k, sub_id, amount, recipient_id, cmte_nm, label
FROM itemised_gifts WHERE person_key IS NOT NULL AND top_k <= 5
