SELECT name, zip_code, zip5,
    regexp_extract_all(name, ', ([^ ]*)', 1)[1] AS first_name,
    regexp_extract(name, '^[^ ,]*') AS last_name,
    person_key, count(*) AS row_count
FROM gift_rows GROUP BY ALL
