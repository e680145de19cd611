WITH replies AS (
    SELECT id, details, if(json_valid(details) AND regexp_matches(details, '^\s*\{'), details, NULL)::JSON AS reply
    FROM ${current_payments}
), texts AS (
    SELECT *, reply ->> 'paid_at' AS paid, reply ->> 'value_date' AS valued, reply ->> 'attempts' AS tried,
           reply ->> 'fee' AS charged, reply ->> 'verified' AS checked, reply ->> 'tags' AS tagged
    FROM replies
), typed AS (
    SELECT *,
           if(regexp_full_match(paid, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?'),
              try_cast(paid[:19] AS TIMESTAMP)
                  - to_minutes(ifnull(try_cast(paid[20:22] AS INT) * 60 + try_cast(paid[20] || paid[24:25] AS INT), 0)),
              NULL) AS paid_at,
           if(regexp_full_match(valued, '\d{4}-\d\d-\d\d'), try_cast(valued AS DATE), NULL) AS value_date,
           if(regexp_full_match(tried, '\d{1,9}'), try_cast(tried AS INT), NULL) AS attempts,
           if(regexp_full_match(charged, '-?\d+(\.\d{1,4})?'), try_cast(charged AS DECIMAL(18, 4)), NULL) AS fee,
           CASE checked WHEN 'true' THEN true WHEN 'false' THEN false END AS verified,
           if(json_type(reply, 'tags') = 'ARRAY'
                  AND len(list_filter(try_cast(reply -> 'tags' AS JSON[]),
                                      lambda tag: json_type(tag) IS DISTINCT FROM 'VARCHAR')) = 0,
              try_cast(reply -> 'tags' AS VARCHAR[]), NULL) AS tags
    FROM texts
), faults AS (
    SELECT *,
           concat_ws(',', if(tried IS NOT NULL AND attempts IS NULL, 'attempts', NULL),
                     if(charged IS NOT NULL AND fee IS NULL, 'fee', NULL),
                     if(paid IS NOT NULL AND paid_at IS NULL, 'paid_at', NULL),
                     if(tagged IS NOT NULL AND tags IS NULL, 'tags', NULL),
                     if(valued IS NOT NULL AND value_date IS NULL, 'value_date', NULL),
                     if(checked IS NOT NULL AND verified IS NULL, 'verified', NULL)) AS bad_fields
    FROM typed
)
SELECT id, paid_at, value_date, attempts, fee, verified, tags,
       CASE WHEN details IS NULL THEN 'missing'
            WHEN reply IS NULL THEN 'malformed'
            WHEN bad_fields <> '' THEN 'rejected'
            ELSE 'ok' END AS status,
       bad_fields
FROM faults
