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
clicks AS (
  SELECT DISTINCT event_id, user_id, event_ts FROM app_events
  WHERE lower(trim(event_type)) = 'notification_click' AND user_id IS NOT NULL
),
credited AS (
  SELECT * FROM (
    SELECT s.recharge_id, s.amount, c.event_id,
           row_number() OVER (PARTITION BY s.recharge_id ORDER BY c.event_ts DESC, c.event_id DESC) AS rn
    FROM success s JOIN clicks c ON c.user_id = s.user_id AND c.event_ts <= s.recharge_ts
         AND c.event_ts > s.recharge_ts - INTERVAL 24 HOURS) WHERE rn = 1
),
led AS (SELECT event_id, count(*) AS recharges, sum(amount) AS amount FROM credited GROUP BY event_id)
SELECT CAST(c.event_ts AS DATE) AS click_date, count(*) AS clicks, count(l.event_id) AS converting_clicks,
       count(l.event_id) / count(*) AS conversion_rate, coalesce(sum(l.recharges), 0)::BIGINT AS recharges,
       coalesce(sum(l.amount), 0)::DOUBLE AS amount
FROM clicks c LEFT JOIN led l ON l.event_id = c.event_id GROUP BY 1
