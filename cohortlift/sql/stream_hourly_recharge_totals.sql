WITH ok AS (
  SELECT recharge_id, min(user_id) AS user_id, min(recharge_ts) AS recharge_ts, max(amount) AS amount
  FROM recharges GROUP BY recharge_id
  HAVING bool_or(lower(trim(status)) = 'success')
)
SELECT date_trunc('hour', recharge_ts) AS window_start, date_trunc('hour', recharge_ts) + INTERVAL 1 HOUR AS window_end,
       count(*)::BIGINT AS recharges, count(DISTINCT user_id)::BIGINT AS users, sum(amount) AS amount
FROM ok GROUP BY date_trunc('hour', recharge_ts)
