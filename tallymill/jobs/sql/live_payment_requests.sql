SELECT * EXCLUDE (_sdc_deleted_at) FROM ${current_payment_requests} WHERE _sdc_deleted_at IS NULL
