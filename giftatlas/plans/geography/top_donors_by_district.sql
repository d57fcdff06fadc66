SELECT geo_id, row_number() OVER (PARTITION BY geo_id ORDER BY total DESC, person_key)::INTEGER AS place,
    person_key, total, total::DOUBLE / sum(total) OVER (PARTITION BY geo_id) AS share
FROM (
    SELECT geo_id, person_key, sum(amount) AS total FROM gift_rows JOIN crosswalk USING (zip5)
    WHERE cycle = 2020 AND person_key IS NOT NULL GROUP BY ALL HAVING total > 0
)
QUALIFY place <= 25
