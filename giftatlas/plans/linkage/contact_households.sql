WITH homes AS (
    SELECT left(zip, 5) AS zip5, vanid, person_key,
        trim(regexp_replace(upper(address), '[^\p{L}\p{Nd}]+', ' ', 'g')) AS street
    FROM keyed_contacts WHERE zip5 <> '' AND street <> ''
)
FROM (SELECT zip5, street, count(DISTINCT vanid) AS records FROM homes GROUP BY ALL)
JOIN (
    SELECT zip5, street, count(h.person_key) AS members, count(t.person_key) AS giving_members,
        coalesce(sum(total_to_candidate), 0) AS total_to_candidate
    FROM (SELECT DISTINCT zip5, street, person_key FROM homes) h
    LEFT JOIN donation_totals t ON t.person_key = h.person_key
    GROUP BY zip5, street
) USING (zip5, street)
