SELECT person_key, recipient_id, amount, min(month) AS first_month, max(month) AS last_month,
    count(DISTINCT month) AS months, count(*) AS gifts
FROM (
    SELECT *, date_trunc('month', gift_date)::DATE AS month,
        month - to_months(dense_rank() OVER (PARTITION BY person_key, recipient_id, amount ORDER BY month)::INTEGER)
            AS streak
    FROM reported_gifts WHERE amount > 0 AND COLUMNS(['person_key', 'recipient_id', 'gift_date']) IS NOT NULL
)
GROUP BY person_key, recipient_id, amount, streak HAVING months >= 3
