SELECT person_key, min(gift_date) AS first_day, max(gift_date) AS last_day, count(*) AS gifts, sum(amount) AS total
FROM (
    SELECT *, count(*) FILTER (gap > 7) OVER (PARTITION BY person_key ORDER BY gift_date) AS burst FROM (
        SELECT *, gift_date - lag(gift_date) OVER (PARTITION BY person_key ORDER BY gift_date) AS gap
        FROM reported_gifts WHERE cycle = 2020 AND amount > 0 AND person_key IS NOT NULL AND gift_date IS NOT NULL
    )
) GROUP BY person_key, burst HAVING gifts >= 3
