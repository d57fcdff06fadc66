SELECT cycle, sub_id, recipient_id FROM gift_rows WHERE cmte_id IS NOT NULL
