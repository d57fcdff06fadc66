SELECT cycle, d.sub_id AS direct_sub_id, first(c.sub_id ORDER BY c.gift_date DESC, c.sub_id) AS conduit_sub_id,
    person_key, recipient_id, amount, min(d.gift_date - c.gift_date)::INTEGER AS days_apart, count(*) AS candidates
FROM reported_gifts d JOIN reported_gifts c USING (cycle, person_key, recipient_id, amount)
WHERE amount > 0 AND d.cmte_id <> 'C00401224' AND c.cmte_id = 'C00401224' AND d.gift_date - c.gift_date BETWEEN 0 AND 7
GROUP BY ALL
