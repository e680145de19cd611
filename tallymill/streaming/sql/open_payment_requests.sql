SELECT tenant_id, count(*) AS request_count, sum(topup)::DECIMAL(28, 4) AS topup, min(due_date) AS earliest_due
FROM ${live_payment_requests}
GROUP BY tenant_id
