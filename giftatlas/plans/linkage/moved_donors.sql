WITH homes AS (
    SELECT cycle, person_key[instr(person_key, '+') + 1:] AS name_key, firm,
        min(person_key) AS only_key, coalesce(sum(amount), 0) AS total
    FROM gift_rows GROUP BY 1, 2, 3
    HAVING count(DISTINCT person_key) = 1 AND regexp_matches(only_key, '^[0-9]{5}')
)
SELECT name_key, firm, a.only_key AS old_key, b.only_key AS new_key, a.total AS old_total, b.total AS new_total
FROM homes a JOIN homes b USING (name_key, firm)
WHERE a.cycle = 2018 AND b.cycle = 2020 AND a.only_key <> b.only_key
