SELECT cycle, person_key, string_agg(job, ',' ORDER BY job) AS employment
FROM itemised_gifts WHERE person_key IS NOT NULL GROUP BY ALL
