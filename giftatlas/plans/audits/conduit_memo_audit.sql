WITH memos AS (FROM reported_gifts WHERE cmte_id = 'C00401224'),
known AS (
    SELECT cycle, sub_id, list(DISTINCT recipient_id ORDER BY recipient_id) AS ids
    FROM (SELECT cycle, sub_id, upper(unnest(regexp_extract_all(memo_text, '[Cc][0-9]+'))) AS recipient_id FROM memos)
    JOIN committee_rows USING (cycle, recipient_id) GROUP BY ALL
)
SELECT cycle, sub_id, amount, recipient_id AS extracted_id, coalesce(ids, []) AS known_ids,
    CASE WHEN ids IS NULL THEN 'no_recipient' WHEN len(ids) > 1 THEN 'ambiguous' ELSE 'recoverable' END AS verdict
FROM memos LEFT JOIN known USING (cycle, sub_id)
WHERE ids IS DISTINCT FROM [recipient_id]
