WITH seen AS (
    SELECT md5(concat_ws('-', id, email,
                         coalesce(customer_code, '_dbt_utils_surrogate_key_null_'),
                         coalesce(sale, '_dbt_utils_surrogate_key_null_'),
                         coalesce(sale_team, '_dbt_utils_surrogate_key_null_'))) AS customer_key, *
    FROM crm_customers
    WHERE email IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY email, extracted_at ORDER BY id DESC) = 1
), openings AS (
    SELECT *
    FROM seen
    QUALIFY customer_key IS DISTINCT FROM lag(customer_key) OVER (PARTITION BY email ORDER BY extracted_at)
)
SELECT * EXCLUDE (extracted_at), extracted_at AS valid_from,
       lead(extracted_at) OVER (PARTITION BY email ORDER BY extracted_at) AS valid_to
FROM openings
