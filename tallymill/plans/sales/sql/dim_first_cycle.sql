SELECT account_id,
       coalesce(billing_cycle, strftime(_created + INTERVAL 7 HOUR, '01-%m-%Y')) AS first_cycle
FROM ${current_invoices}
WHERE status IN ('open', 'paid') AND NOT coalesce(is_trial, false) AND account_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY _created NULLS LAST, id) = 1
