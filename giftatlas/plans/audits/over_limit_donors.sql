SELECT person_key, recipient_id, transaction_pgi AS election,
    min(gift_date) FILTER (balance > 2800) AS first_over, max(balance) AS peak, sum(amount) AS final_total
FROM (
    SELECT *, sum(amount) OVER (PARTITION BY person_key, recipient_id, transaction_pgi ORDER BY gift_date) AS balance
    FROM reported_gifts
    WHERE cycle = 2020 AND COLUMNS(['person_key', 'recipient_id', 'transaction_pgi', 'gift_date', 'amount']) IS NOT NULL
)
GROUP BY ALL HAVING peak > 2800
