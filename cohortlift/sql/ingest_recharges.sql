SELECT recharge_id, user_id, recharge_ts, CAST(recharge_ts AS DATE) AS recharge_date, amount,
       lower(trim(status)) AS status, payment_method, offer_code, balance_after, ingested_at
FROM (SELECT DISTINCT * FROM recharges)
WHERE amount IS NOT NULL AND amount > 0 AND lower(trim(status)) IN ('success', 'failed', 'pending', 'reversed')
