WITH links AS (
    SELECT recipient_id, person_key,
        CASE WHEN person_key IN (SELECT person_key FROM keyed_donations WHERE amount > 0) THEN person_key END
            AS supporter
    FROM support_rows WHERE cycle = 2020
)
SELECT *, rate / (SELECT nullif(count(DISTINCT supporter), 0) / count(DISTINCT person_key) FROM links) AS lift FROM (
    SELECT recipient_id, count(DISTINCT person_key) AS donors, count(DISTINCT supporter) AS supporters,
        supporters / donors AS rate
    FROM links GROUP BY recipient_id
)
