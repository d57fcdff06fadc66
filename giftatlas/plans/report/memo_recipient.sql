SELECT cycle, sub_id, memo_text, recipient_id FROM gift_rows WHERE cmte_id = 'C00401224'
