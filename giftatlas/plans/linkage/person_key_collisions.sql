FROM (
    SELECT person_key, count(DISTINCT sboeid) AS voter_count, list(DISTINCT sboeid ORDER BY sboeid) AS voter_ids
    FROM keyed_voters GROUP BY ALL HAVING voter_count > 1
) JOIN (
    SELECT person_key, count(DISTINCT name) AS name_spellings, coalesce(sum(amount), 0) AS total
    FROM gift_rows WHERE cycle = 2020 GROUP BY person_key
) USING (person_key)
