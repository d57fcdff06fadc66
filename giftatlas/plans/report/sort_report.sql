SELECT person_key, sboeid, vanid, total_to_candidate FROM report_rows
ORDER BY total_to_candidate DESC NULLS LAST, person_key
