SELECT * EXCLUDE (zip5, person_key, recipient_id, firm, amount, gift_date) REPLACE (recipient_id AS cmte_id)
FROM gift_rows g WHERE g.cmte_id IS NOT NULL
