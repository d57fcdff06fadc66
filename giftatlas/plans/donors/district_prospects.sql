SELECT person_key, row_number() OVER (ORDER BY total DESC, person_key) AS call_order, total, largest,
    preferredphone AS phone, preferredemail AS email
FROM (
    SELECT person_key, sum(amount) AS total, max(amount) AS largest FROM gift_rows JOIN home_zips USING (zip5)
    WHERE cycle = 2020 AND person_key IS NOT NULL GROUP BY ALL HAVING total > 0
)
ANTI JOIN keyed_donations USING (person_key)
LEFT JOIN contact_records ON contact_key = person_key
