WITH people(source, whole_row, zip, person_key) AS (
    SELECT 'contributions_' || cycle, g::VARCHAR, zip5, person_key FROM gift_rows g
    UNION ALL SELECT 'voters', v::VARCHAR, rzip5, person_key FROM keyed_voters v
    UNION ALL SELECT 'campaign_donations', d::VARCHAR, donor_zip, person_key FROM keyed_donations d
    UNION ALL SELECT 'contacts', c::VARCHAR, zip, person_key FROM keyed_contacts c
)
SELECT source, count(whole_row) AS row_count,
    row_count - count(DISTINCT whole_row) AS repeated_rows,
    row_count - count(*) FILTER (regexp_full_match(zip, '[0-9]{5}')) AS bad_zip_rows,
    row_count - count(person_key) AS null_key_rows,
    count(DISTINCT person_key) AS distinct_keys,
    coalesce(max(key_rows), 0) AS max_rows_per_key
FROM unnest(['contributions_2018', 'contributions_2020', 'voters', 'campaign_donations', 'contacts']) s(source)
LEFT JOIN (SELECT *, count(person_key) OVER (PARTITION BY source, person_key) AS key_rows FROM people) USING (source)
GROUP BY source
