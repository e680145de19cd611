WITH holders AS (
    SELECT tenant_id, listed.email IS NOT NULL AS is_listed, exempt_from
    FROM ${current_accounts} account
    LEFT JOIN (SELECT email, min(date) AS exempt_from FROM whitelist_users GROUP BY email) listed
           ON listed.email = account.email
)
SELECT id AS request_id, tenant_id, billing_cycle, topup,
       CASE WHEN tenant_id IS NULL THEN 'no_tenant'
            WHEN tenant_id IN (SELECT tenant_id FROM holders) THEN 'whitelisted'
            ELSE 'unknown_tenant' END AS reason
FROM ${current_payment_requests} request
WHERE _sdc_deleted_at IS NULL
  AND NOT EXISTS (FROM holders
                  WHERE holders.tenant_id = request.tenant_id
                    AND (NOT is_listed OR due_date + INTERVAL 7 HOUR < exempt_from))
