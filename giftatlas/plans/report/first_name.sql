SELECT cycle, sub_id, name, regexp_extract_all(name, ', ([^ ]*)', 1)[1] AS first_name FROM gift_rows
