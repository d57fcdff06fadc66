SELECT cycle, sub_id, cmte_id, tran_id, file_num, amount,
    count(*) OVER filed AS versions, first_value(amount) OVER filed AS first_amount
FROM reported_gifts
WINDOW filed AS (
    PARTITION BY cycle, cmte_id, tran_id, CASE WHEN cmte_id IS NULL OR coalesce(tran_id, '') = '' THEN sub_id END
    ORDER BY file_num NULLS FIRST, sub_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
)
QUALIFY sub_id = last_value(sub_id) OVER filed
