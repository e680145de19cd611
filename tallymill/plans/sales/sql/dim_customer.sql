SELECT *
FROM ${customer_history}
QUALIFY row_number() OVER (PARTITION BY email ORDER BY valid_from DESC) = 1
