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
success AS (SELECT * FROM state WHERE status = 'success')
SELECT recharge_id, user_id, recharge_ts, recharge_date, amount, status, payment_method, offer_code, balance_after, ingested_at, versions::BIGINT AS versions FROM state
