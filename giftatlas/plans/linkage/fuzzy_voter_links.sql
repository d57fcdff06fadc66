-- DuckDB measures edit distance in bytes, so the characters of each pair are first mapped to single bytes.
WITH known AS (SELECT DISTINCT person_key AS voter_key FROM keyed_voters WHERE person_key IS NOT NULL),
missed AS (SELECT DISTINCT person_key FROM gift_rows WHERE cycle = 2020 AND person_key NOT IN (FROM known)),
pairs AS (
    SELECT person_key, voter_key, person_key || voter_key AS letters,
        array_to_string([chr(code::INTEGER) FOR code IN range(1, 128)], '') AS bytes
    FROM missed JOIN known ON left(person_key, 5) = left(voter_key, 5)
    WHERE abs(len(person_key) - len(voter_key)) <= 2
)
SELECT person_key, first(voter_key ORDER BY edits, voter_key) AS voter_key, min(edits)::INTEGER AS distance,
    count(*) AS candidates
FROM (
    SELECT *, CASE WHEN strlen(letters) = len(letters) THEN levenshtein(person_key, voter_key)
        ELSE levenshtein(translate(person_key, letters, bytes), translate(voter_key, letters, bytes)) END AS edits
    FROM pairs
)
WHERE edits <= 2 GROUP BY person_key
