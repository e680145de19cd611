WITH counts AS (
    SELECT 'accounts' AS stream, count(*) AS row_count, count(COLUMNS(*)) AS "\0" FROM accounts
    UNION ALL BY NAME
    SELECT 'payments' AS stream, count(*) AS row_count, count(COLUMNS(*)) AS "\0" FROM payments
    UNION ALL BY NAME
    SELECT 'balance_adjustments' AS stream, count(*) AS row_count, count(COLUMNS(*)) AS "\0" FROM balance_adjustments
    UNION ALL BY NAME
    SELECT 'invoices' AS stream, count(*) AS row_count, count(COLUMNS(*)) AS "\0" FROM invoices
    UNION ALL BY NAME
    SELECT 'bills' AS stream, count(*) AS row_count, count(COLUMNS(*)) AS "\0" FROM bills
    UNION ALL BY NAME
    SELECT 'bill_lines' AS stream, count(*) AS row_count, count(COLUMNS(*)) AS "\0" FROM bill_lines
)
SELECT stream, column_name,
       CASE WHEN data_type = 'TIMESTAMP' THEN 'date-time'
            WHEN data_type = 'DATE' THEN 'date'
            WHEN data_type IN ('INTEGER', 'BIGINT') THEN 'integer'
            WHEN data_type = 'DOUBLE' OR data_type LIKE 'DECIMAL%' THEN 'number'
            WHEN data_type = 'BOOLEAN' THEN 'boolean'
            ELSE 'string' END AS declared_type,
       row_count, row_count - value AS null_count
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (stream, row_count)))
JOIN information_schema.columns ON table_name = stream AND column_name = name
