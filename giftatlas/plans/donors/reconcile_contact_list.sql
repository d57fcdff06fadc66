WITH gifts AS (
    SELECT DISTINCT person_key, receipt_id, given_on, year(given_on) * 12 + month(given_on) AS month
    FROM keyed_donations WHERE amount > 0 AND person_key IS NOT NULL
),
monthly AS (
    SELECT person_key FROM gifts a JOIN gifts b USING (person_key) JOIN gifts c USING (person_key)
    WHERE b.month = a.month + 1 AND c.month = a.month + 2
),
flagged AS (
    SELECT *, if(gifts > 0, 'Y', 'N') AS donor, if(person_key IN (FROM monthly), 'Y', 'N') AS monthlydonor
    FROM (
        SELECT person_key, vanid, max(donor) AS old_donor, max(monthlydonor) AS old_monthlydonor
        FROM keyed_contacts WHERE person_key IS NOT NULL GROUP BY ALL
    )
    FULL JOIN (SELECT person_key, count(*) AS gifts, max(given_on) AS last_gift FROM gifts GROUP BY ALL)
    USING (person_key)
)
SELECT person_key, vanid,
    CASE WHEN vanid IS NULL THEN 'add'
        WHEN donor = coalesce(old_donor, 'N') AND monthlydonor = coalesce(old_monthlydonor, 'N') THEN 'keep'
        ELSE 'update' END AS action,
    old_donor, donor, old_monthlydonor, monthlydonor, coalesce(gifts, 0) AS gifts, last_gift
FROM flagged
