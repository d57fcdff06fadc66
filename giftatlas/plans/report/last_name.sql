SELECT cycle, sub_id, name, regexp_extract(name, '^[^ ,]*') AS last_name FROM gift_rows
