WITH kept AS (FROM reported_gifts SEMI JOIN latest_amendments USING (cycle, sub_id)),
kept_totals AS (
    SELECT cycle, person_key, sum(amount) AS kept_total, sum(amount) FILTER (again) AS again_total FROM (
        SELECT *, d.amount > 0 AND d.cmte_id <> 'C00401224' AND EXISTS (
            FROM kept c
            WHERE c.cmte_id = 'C00401224' AND c.cycle = d.cycle AND c.person_key = d.person_key
                AND c.recipient_id = d.recipient_id AND c.amount = d.amount
                AND d.gift_date - c.gift_date BETWEEN 0 AND 7
        ) AS again
        FROM kept d
    ) GROUP BY ALL
)
SELECT cycle, person_key, filed_total,
    filed_total - coalesce(kept_total, 0) AS refiled,
    coalesce(again_total, 0) AS double_counted,
    filed_total - refiled - double_counted AS net_total
FROM (SELECT cycle, person_key, sum(coalesce(amount, 0)) AS filed_total FROM gift_rows GROUP BY ALL)
LEFT JOIN kept_totals USING (cycle, person_key)
WHERE person_key IS NOT NULL
