SELECT *,
       concat_ws(',', if(account_id IS NULL, 'account_id', NULL),
                 if(coalesce(service_type, '') = '', 'service_type', NULL)) AS missing_fields
FROM ${v4_rolled_up_lines}
WHERE missing_fields <> ''
