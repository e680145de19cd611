SELECT billing_cycle, account_id, service_type,
       if(service_type IN ('cloud_server', 'dbaas', 'container_registry', 'kubernetes_engine', 'api_gateway',
                           'ddos', 'vod', 'kas', 'app_engine', 'lms', 'traffic_manager'),
          'no_bill', 'not_metered') AS reason,
       count(DISTINCT invoice_id) AS invoice_count, sum(total)::DECIMAL(28, 4) AS total
FROM ${v4_invoice_rollup}
ANTI JOIN (SELECT billing_cycle, account_id, service_name AS service_type FROM ${usage_bills} WHERE is_metered)
    USING (billing_cycle, account_id, service_type)
WHERE status IN ('open', 'paid') AND NOT coalesce(is_trial, false)
GROUP BY ALL
