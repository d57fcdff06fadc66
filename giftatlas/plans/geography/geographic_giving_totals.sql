SELECT cycle, ['zip', 'state', '', 'cycle'][grouping(state, zip5) + 1] AS level, state, zip5,
    count(*) AS row_count, coalesce(sum(amount), 0) AS total, count(DISTINCT person_key) AS donors
FROM (
    SELECT cycle, coalesce(upper(trim(state, ' ')), '') AS state, coalesce(zip5, '') AS zip5, amount, person_key
    FROM gift_rows
)
GROUP BY cycle, ROLLUP (state, zip5)
