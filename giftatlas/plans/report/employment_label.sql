SELECT cycle, sub_id, ' ' || occupation || '/' || employer AS label FROM gift_rows
