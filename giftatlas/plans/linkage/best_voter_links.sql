WITH donors AS (FROM gift_rows WHERE cycle = 2020 AND person_key IS NOT NULL),
candidates(person_key, step, sboeid, has_rivals) AS (
    SELECT person_key, 1, sboeid, false FROM keyed_voters
    UNION SELECT person_key, 2, sboeid, false FROM cleaned_name_links JOIN donors USING (name, zip_code)
    UNION SELECT f.person_key, 3, sboeid, f.candidates > 1
    FROM fuzzy_voter_links f JOIN keyed_voters v ON v.person_key = f.voter_key
)
SELECT person_key, ['exact', 'cleaned', 'fuzzy'][step] AS method,
    CASE WHEN count(DISTINCT sboeid) = 1 AND NOT bool_or(has_rivals) THEN min(sboeid) END AS sboeid
FROM (SELECT DISTINCT person_key FROM donors)
LEFT JOIN (FROM candidates QUALIFY step = min(step) OVER (PARTITION BY person_key)) USING (person_key)
GROUP BY person_key, step
