WITH balances AS (FROM main.balances WHERE _updated <= '2024-06-03 19:00:00')
SELECT *,
       CASE WHEN id NOT IN (SELECT id FROM balances WHERE _updated <= '2024-06-02 19:00:00') THEN 'inserted'
            WHEN _updated > '2024-06-02 19:00:00' THEN 'updated'
            WHEN _updated >= '2024-06-01 17:00:00' THEN 'reread'
            ELSE 'kept' END AS action
FROM ${current_balances}
