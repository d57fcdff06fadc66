SELECT cycle, sub_id, cmte_id, CASE cmte_id WHEN 'C00401224' THEN 'conduit' ELSE 'direct' END AS route
FROM gift_rows WHERE cmte_id IS NOT NULL
