WITH earlier AS (
    SELECT person_key, sum(amount) AS old_total, max(amount) AS old_largest, count(amount) AS old_gifts
    FROM reported_gifts WHERE cycle = 2020 AND person_key IS NOT NULL GROUP BY ALL
), later AS (
    SELECT lower(
            left(zip_code, 5) || '+' || regexp_extract(name, ', ([^ ]*)', 1) || '+' || regexp_extract(name, '^[^ ,]*')
        ) AS person_key,
        sum(transaction_amt) AS new_total, max(transaction_amt) AS new_largest, count(transaction_amt) AS new_gifts
    FROM updated_contributions WHERE contains(name, ', ') AND zip_code IS NOT NULL GROUP BY ALL
)
SELECT person_key, old_total, new_total, old_largest, new_largest, old_gifts, new_gifts
FROM earlier FULL JOIN later USING (person_key)
WHERE old_total IS DISTINCT FROM new_total OR old_largest IS DISTINCT FROM new_largest
    OR old_gifts IS DISTINCT FROM new_gifts
