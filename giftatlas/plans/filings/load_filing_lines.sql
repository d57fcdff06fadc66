WITH split AS (SELECT line_id, cycle, [nullif(field, '') FOR field IN string_split(line, '|')] AS f FROM filing_lines),
checked AS (
    SELECT *, CASE
        WHEN len(f) <> 21 THEN 'field_count'
        WHEN f[1] = 'CMTE_ID' THEN 'header'
        WHEN NOT regexp_full_match(f[21], '[0-9]+') OR try_cast(f[21] AS BIGINT) IS NULL THEN 'bad_id'
        WHEN NOT regexp_full_match(f[18], '[0-9]+') OR try_cast(coalesce(f[18], '0') AS BIGINT) IS NULL THEN 'bad_id'
        WHEN f[14] IS NOT NULL AND NOT (
            regexp_full_match(f[14], '[0-9]{8}') AND coalesce(year(try_strptime(f[14], '%m%d%Y')), 0) >= 1900
        ) THEN 'bad_date'
        WHEN NOT regexp_full_match(f[15], '-?[0-9]{1,16}(\.[0-9][0-9]?)?') THEN 'bad_amount'
        ELSE 'ok' END AS status
    FROM split
)
SELECT line_id, cycle, status,
    v[1] AS cmte_id, v[2] AS amndt_ind, v[3] AS rpt_tp, v[4] AS transaction_pgi, v[5] AS image_num,
    v[6] AS transaction_tp, v[7] AS entity_tp, v[8] AS name, v[9] AS city, v[10] AS state, v[11] AS zip_code,
    v[12] AS employer, v[13] AS occupation, strptime(v[14], '%m%d%Y')::DATE AS transaction_dt,
    v[15]::DECIMAL(18, 2) AS transaction_amt, v[16] AS other_id, v[17] AS tran_id, v[18]::BIGINT AS file_num,
    v[19] AS memo_cd, v[20] AS memo_text, v[21]::BIGINT AS sub_id
FROM (SELECT *, CASE status WHEN 'ok' THEN f END AS v FROM checked)
