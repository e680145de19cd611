SELECT * FROM ${v4_rolled_up_lines} WHERE account_id IS NOT NULL AND service_type <> ''
