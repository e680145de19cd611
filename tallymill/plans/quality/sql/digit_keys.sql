WITH codes (source_table, source_key, code) AS (
    SELECT 'customer', c_custkey, c_name FROM customer
    UNION ALL
    SELECT 'supplier', s_suppkey, s_name FROM supplier
    UNION ALL
    SELECT 'nation', n_nationkey, n_name FROM nation
), keyed AS (
    SELECT *, try_cast(array_to_string(regexp_extract_all(code, '[0-9]'), '') AS INT) AS digit_key FROM codes
)
SELECT *,
       CASE WHEN digit_key IS NULL THEN 'invalid'
            WHEN count(*) OVER (PARTITION BY source_table, digit_key) > 1 THEN 'collision'
            ELSE 'ok' END AS status
FROM keyed
