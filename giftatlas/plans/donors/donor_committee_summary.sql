SELECT cycle, person_key, recipient_id, cmte_nm, sum(amount) AS total, max(amount) AS largest,
    count(amount) AS number_of_donations, coalesce(max(amount, 3), []) AS top_amounts
FROM gift_rows JOIN committee_names USING (cycle, recipient_id)
WHERE person_key IS NOT NULL GROUP BY cycle, person_key, recipient_id, cmte_nm
