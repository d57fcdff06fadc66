WITH placed AS (
    SELECT *, nullif(upper(trim(state, ' ')), '') AS stated,
        CASE WHEN regexp_full_match(zip5, '[0-9]{5}') AND zip5 <> '00000' THEN zip5 END AS zip
    FROM reported_gifts
),
typical AS (
    SELECT cycle, recipient_id, list(amount ORDER BY amount)[(count(*) + 1) // 2] AS typical_amount
    FROM placed WHERE amount > 0 GROUP BY ALL
),
majorities AS (
    SELECT zip, stated AS usual FROM placed WHERE stated IS NOT NULL GROUP BY zip, stated
    QUALIFY 2 * count(*) > sum(count(*)) OVER (PARTITION BY zip)
)
SELECT cycle, sub_id, recipient_id, amount, typical_amount,
    coalesce(amount > 1000 * typical_amount::DECIMAL(28, 2), false) AS outsized,
    coalesce(year(gift_date) NOT IN (cycle, cycle - 1), false) AS off_cycle,
    coalesce(entity_tp NOT IN ('IND', 'CAN'), false) AS not_person,
    coalesce(stated <> usual, false) AS wrong_state
FROM placed LEFT JOIN typical USING (cycle, recipient_id) LEFT JOIN majorities USING (zip)
WHERE outsized OR off_cycle OR not_person OR wrong_state
