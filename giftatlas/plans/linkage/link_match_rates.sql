SELECT split_part(person_key, '+', 1) AS zip5, count(*) AS donors,
    count(*) FILTER (voter) AS in_voters, count(*) FILTER (contact) AS in_contacts,
    count(*) FILTER (supporter) AS in_campaign, count(*) FILTER (NOT (voter OR contact OR supporter)) AS in_none,
    in_voters / donors AS voter_rate
FROM (
    SELECT DISTINCT person_key,
        EXISTS (FROM keyed_voters o WHERE o.person_key = g.person_key) AS voter,
        EXISTS (FROM keyed_contacts o WHERE o.person_key = g.person_key) AS contact,
        EXISTS (FROM keyed_donations o WHERE o.person_key = g.person_key) AS supporter
    FROM gift_rows g WHERE person_key IS NOT NULL
) GROUP BY 1
