SELECT person_key, list_sort(list_distinct(list(year))) AS voting_years, count(DISTINCT year) AS years_voted,
    max(year) AS last_year
FROM (
    SELECT person_key, try_cast(regexp_extract(entry, '(19|20)[0-9][0-9]') AS INTEGER) AS year
    FROM keyed_voters, unnest(string_split(coalesce(voterhistory, ''), ';')) history(entry)
    WHERE person_key IN (SELECT person_key FROM gift_rows WHERE cycle = 2020)
) GROUP BY person_key
