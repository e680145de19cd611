SELECT *,
       service_name IN ('cloud_server', 'dbaas', 'container_registry', 'kubernetes_engine', 'api_gateway',
                        'ddos', 'vod', 'kas', 'app_engine', 'lms', 'traffic_manager') AS is_metered
FROM ${current_bills}
WHERE bill_type = 'usage' AND status IN ('active', 'closed')
