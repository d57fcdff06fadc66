SELECT person_key, total_to_candidate, max(amount) AS largest_elsewhere,
    (5600 - total_to_candidate)::DECIMAL(18, 2) AS headroom, least(headroom, largest_elsewhere) AS suggested_ask
FROM donation_totals JOIN gift_rows USING (person_key)
WHERE cycle = 2020 AND total_to_candidate > 0 AND total_to_candidate < 5600
GROUP BY person_key, total_to_candidate HAVING total_to_candidate < largest_elsewhere
