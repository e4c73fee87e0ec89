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
typed AS (SELECT s.*, o.offer_type FROM success s LEFT JOIN offers o ON o.offer_code = s.offer_code),
last_bal AS (
  SELECT user_id, recharge_date, balance_after FROM (
    SELECT user_id, recharge_date, balance_after,
           row_number() OVER (PARTITION BY user_id, recharge_date ORDER BY recharge_ts DESC, recharge_id DESC) AS rn
    FROM success) WHERE rn = 1
),
days AS (
  SELECT user_id, recharge_date AS cohort_recharge_date, sum(amount) AS recharge_amount_on_day,
         count(*) AS recharge_count_on_day,
         max(CASE WHEN offer_type = 'coupon' THEN 1 ELSE 0 END) AS has_used_coupon_on_day,
         max(CASE WHEN offer_type = 'promo' THEN 1 ELSE 0 END) AS has_done_promo_recharge
  FROM typed GROUP BY user_id, recharge_date
),
rech AS (
  SELECT d.user_id, d.cohort_recharge_date, d.recharge_amount_on_day, d.recharge_count_on_day::BIGINT AS recharge_count_on_day,
         b.balance_after AS wallet_balance_after_recharge,
         coalesce(sum(d.recharge_count_on_day) OVER w, 0)::BIGINT AS lifetime_recharge_count_before_day,
         coalesce(sum(d.recharge_amount_on_day) OVER w, 0)::DOUBLE AS lifetime_recharge_amount_before_day,
         d.has_used_coupon_on_day::BIGINT AS has_used_coupon_on_day, d.has_done_promo_recharge::BIGINT AS has_done_promo_recharge
  FROM days d JOIN last_bal b ON b.user_id = d.user_id AND b.recharge_date = d.cohort_recharge_date
  WINDOW w AS (PARTITION BY d.user_id ORDER BY d.cohort_recharge_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
lastday AS (SELECT max(CAST(recharge_ts AS DATE)) AS ld FROM recharges),
nxt AS (
  SELECT user_id, cohort_recharge_date,
         lead(cohort_recharge_date) OVER (PARTITION BY user_id ORDER BY cohort_recharge_date) AS nd
  FROM rech
),
keys AS (SELECT user_id, cohort_recharge_date FROM rech),
ev AS (
  SELECT DISTINCT event_id, user_id, CAST(event_ts AS DATE) AS d, lower(trim(event_type)) AS t, session_id
  FROM app_events WHERE user_id IS NOT NULL
),
eng AS (
  SELECT c.user_id, c.cohort_recharge_date,
         count(DISTINCT e.session_id)::BIGINT AS sessions_last_7d,
         count(DISTINCT CASE WHEN e.t = 'app_launch' THEN e.event_id END)::BIGINT AS app_launches_last_7d,
         count(DISTINCT CASE WHEN e.t = 'notification_click' THEN e.event_id END)::BIGINT AS notifications_clicked_last_7d
  FROM keys c LEFT JOIN ev e ON e.user_id = c.user_id
       AND e.d BETWEEN c.cohort_recharge_date - 7 AND c.cohort_recharge_date - 1
  GROUP BY c.user_id, c.cohort_recharge_date
)
SELECT * FROM eng
