SELECT strftime(local_start, '%Y-%m') AS month, local_start - INTERVAL 7 HOUR AS start_utc,
       local_start + INTERVAL 1 MONTH - INTERVAL 7 HOUR AS end_utc, count(*) AS adjustments,
       count(*) FILTER (_created < local_start) AS shifted
FROM (SELECT _created, date_trunc('month', _created + INTERVAL 7 HOUR)::TIMESTAMP AS local_start
      FROM ${current_balance_adjustments}
      WHERE _created IS NOT NULL)
GROUP BY local_start
