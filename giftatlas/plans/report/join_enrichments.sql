SELECT person_key, sboeid, vanid, total_to_candidate FROM report_rows
