SELECT *
FROM accounts
QUALIFY row_number() OVER (PARTITION BY id ORDER BY _updated DESC) = 1
