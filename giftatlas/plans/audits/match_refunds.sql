SELECT r.cycle, r.sub_id AS refund_sub_id, r.person_key, r.recipient_id, r.amount AS refund_amount,
    g.sub_id AS gift_sub_id, g.amount AS gift_amount, (r.gift_date - g.gift_date)::INTEGER AS days_apart
FROM (FROM reported_gifts WHERE amount < 0) r
LEFT JOIN reported_gifts g ON g.cycle = r.cycle AND g.person_key = r.person_key AND g.recipient_id = r.recipient_id
    AND g.gift_date <= r.gift_date AND g.amount >= -r.amount
QUALIFY row_number() OVER (PARTITION BY r.cycle, r.sub_id ORDER BY g.gift_date DESC, g.sub_id) = 1
