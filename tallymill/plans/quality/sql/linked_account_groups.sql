WITH RECURSIVE current AS ${current_accounts},
links AS (
    SELECT one.id, other.id AS linked FROM current one JOIN current other USING (email) WHERE email <> ''
    UNION
    SELECT one.id, other.id FROM current one JOIN current other USING (tenant_id) WHERE tenant_id <> ''
), reached (account_id, origin) AS (
    SELECT id, id FROM current WHERE id NOT IN (SELECT id FROM links WHERE linked < id)
    UNION
    SELECT linked, origin FROM reached JOIN links ON id = account_id
)
SELECT account_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY account_id
