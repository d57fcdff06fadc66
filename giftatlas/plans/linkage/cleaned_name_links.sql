WITH people AS (
    SELECT name, zip_code, NULL AS sboeid, regexp_extract(zip_code, '[0-9]+') AS digits,
        regexp_extract(name, '^[^,]*, *([^ ]+)', 1) AS given, split_part(name, ',', 1) AS surname
    FROM contributions_2020
    UNION
    SELECT NULL, NULL, sboeid, regexp_extract(rzip5, '[0-9]+'), regexp_extract(firstname, '[^ ]+'), lastname FROM voters
), keyed AS (
    SELECT DISTINCT name, zip_code, sboeid,
        CASE WHEN len(digits) > 8 THEN left(digits, 5)
            WHEN len(digits) > 5 THEN left(lpad(digits, 9, '0'), 5)
            WHEN len(digits) > 0 THEN lpad(digits, 5, '0') END
        || '+' || nullif(regexp_replace(lower(strip_accents(given)), '[^a-z]', '', 'g'), '')
        || '+' || nullif(regexp_replace(lower(strip_accents(surname)), '[^a-z]', '', 'g'), '') AS link_key
    FROM people
)
SELECT d.name, d.zip_code, v.sboeid, link_key, count(*) OVER (PARTITION BY d.name, d.zip_code) AS candidates
FROM keyed d JOIN keyed v USING (link_key) WHERE d.sboeid IS NULL AND v.sboeid IS NOT NULL
