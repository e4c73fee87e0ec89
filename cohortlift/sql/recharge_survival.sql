WITH valid AS (
  SELECT DISTINCT recharge_id, user_id, recharge_ts, CAST(recharge_ts AS DATE) AS recharge_date, amount,
         lower(trim(status)) AS status, payment_method, offer_code, balance_after, ingested_at
  FROM recharges
  WHERE amount IS NOT NULL AND amount > 0 AND lower(trim(status)) IN ('success', 'failed', 'pending', 'reversed')
),
state AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, count(*) OVER (PARTITION BY recharge_id) AS versions,
           row_number() OVER (PARTITION BY recharge_id ORDER BY ingested_at DESC, status DESC, user_id DESC NULLS LAST, recharge_ts DESC NULLS LAST, amount DESC NULLS LAST, payment_method DESC NULLS LAST, offer_code DESC NULLS LAST, balance_after DESC NULLS LAST) AS rn
    FROM valid) WHERE rn = 1
),
success AS (SELECT * FROM state WHERE status = 'success'),
days AS (SELECT DISTINCT user_id, recharge_date AS d FROM success),
waits AS (
  SELECT user_id, coalesce(nd, (SELECT max(CAST(recharge_ts AS DATE)) FROM recharges)) - d AS w, nd IS NOT NULL AS ended
  FROM (SELECT *, lead(d) OVER (PARTITION BY user_id ORDER BY d) AS nd FROM days)
),
sources AS (
  SELECT u.user_id, CASE WHEN u.campaign_code IS NULL THEN 'Organic' ELSE c.acquisition_source END AS acquisition_source
  FROM app_users u LEFT JOIN campaigns c ON c.campaign_code = u.campaign_code
),
known AS (SELECT s.acquisition_source, w.w, w.ended FROM waits w LEFT JOIN sources s ON s.user_id = w.user_id),
ends AS (SELECT acquisition_source, w, count(*) AS recharged FROM known WHERE ended GROUP BY ALL),
risk AS (
  SELECT e.acquisition_source, e.w, e.recharged,
         (SELECT count(*) FROM known k WHERE k.acquisition_source IS NOT DISTINCT FROM e.acquisition_source AND k.w >= e.w) AS at_risk
  FROM ends e
)
SELECT acquisition_source, w::INT AS days_after, at_risk::BIGINT AS at_risk, recharged::BIGINT AS recharged,
       product(1 - recharged / at_risk) OVER (PARTITION BY acquisition_source ORDER BY w) AS share_waiting
FROM risk
