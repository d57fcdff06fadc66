SELECT CASE cmte_id WHEN 'C00401224' THEN regexp_extract_all(memo_text, 'C[0-9]+')[1] ELSE cmte_id END AS recipient_id,
    count(*) AS row_count, coalesce(sum(transaction_amt), 0) AS total, count(*) FILTER (from_update) AS updated_rows
FROM updated_contributions WHERE recipient_id IS NOT NULL GROUP BY 1
