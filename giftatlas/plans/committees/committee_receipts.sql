SELECT cycle, recipient_id, cmte_nm,
    coalesce(sum(amount) FILTER (amount > 0 AND cmte_id <> 'C00401224'), 0) AS direct,
    coalesce(sum(amount) FILTER (amount > 0 AND cmte_id = 'C00401224'), 0) AS via_conduit,
    coalesce(sum(amount) FILTER (amount < 0), 0) AS refunds,
    direct + via_conduit + refunds AS net,
    coalesce(sum(amount) FILTER (amount > 0 AND amount <= 200), 0) AS small_gifts,
    count(DISTINCT person_key) AS donors
FROM committee_names LEFT JOIN gift_rows USING (cycle, recipient_id) GROUP BY cycle, recipient_id, cmte_nm
