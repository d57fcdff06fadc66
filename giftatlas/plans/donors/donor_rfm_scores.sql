SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY last_gift) - 1) // count(*) OVER ())::INTEGER AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY gifts) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY total) - 1) // count(*) OVER ())::INTEGER AS money_score
FROM (
    SELECT person_key, max(gift_date) AS last_gift, count(*) AS gifts, sum(amount) AS total FROM reported_gifts
    WHERE cycle = 2020 AND person_key IS NOT NULL AND amount > 0 AND year(gift_date) IN (2019, 2020) GROUP BY ALL
)
