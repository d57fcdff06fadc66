SELECT person_key,
    sum(coalesce(amount, 0)) FILTER (cycle = 2018) AS total_2018,
    sum(coalesce(amount, 0)) FILTER (cycle = 2020) AS total_2020,
    coalesce(total_2020, 0) - coalesce(total_2018, 0) AS change,
    CASE WHEN total_2018 IS NULL THEN 'new' WHEN total_2020 IS NULL THEN 'lapsed'
        ELSE ['down', 'same', 'up'][sign(change) + 2] END AS trend
FROM gift_rows WHERE person_key IS NOT NULL GROUP BY person_key
