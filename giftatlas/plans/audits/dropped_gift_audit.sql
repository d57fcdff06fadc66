SELECT cycle, outcome, count(*) AS row_count, coalesce(sum(amount), 0) AS total FROM (
    SELECT cycle, amount, CASE
        WHEN cmte_id IS NULL THEN 'no_committee'
        WHEN recipient_id IS NULL THEN 'no_memo_recipient'
        WHEN recipient_id NOT IN (SELECT recipient_id FROM committee_rows c WHERE c.cycle = g.cycle)
            THEN 'unknown_recipient'
        WHEN zip5 IS NULL OR zip5 NOT IN (SELECT zip_code FROM zip_areas) THEN 'unknown_zip'
        WHEN zip5 NOT IN (FROM home_zips) THEN 'outside_district'
        WHEN name IS NULL OR NOT contains(name, ', ') THEN 'unparsed_name'
        ELSE 'kept' END AS outcome
    FROM gift_rows g
) GROUP BY ALL
