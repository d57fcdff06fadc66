SELECT person_key, sum(amount) AS total, max(amount) AS largest, count(amount) AS number_of_donations,
    coalesce(max(amount, 5), []) AS top_amounts, max(gift_date) AS last_gift
FROM gift_rows WHERE cycle = 2020 AND person_key IS NOT NULL GROUP BY person_key
