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
keys AS (SELECT r.user_id, r.cohort_recharge_date FROM rech r JOIN nxt n USING (user_id, cohort_recharge_date) WHERE r.cohort_recharge_date BETWEEN DATE '2026-01-05' AND DATE '2026-01-18' AND (CASE WHEN n.nd <= n.cohort_recharge_date + 7 THEN 1 WHEN n.cohort_recharge_date + 7 <= (SELECT ld FROM lastday) THEN 0 END::BIGINT) IS NOT NULL),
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
),
co AS (SELECT *, CAST(started_at AS DATE) AS d FROM consultations),
free AS (SELECT user_id, min(d) AS first_free FROM co WHERE is_free GROUP BY user_id),
cons AS (
  SELECT c.user_id, c.cohort_recharge_date,
         count(x.consultation_id)::BIGINT AS consultations_last_7d,
         coalesce(sum(x.paid_minutes), 0)::DOUBLE AS paid_consult_minutes_last_7d,
         avg(x.rating) AS avg_consult_rating,
         coalesce(max(CASE WHEN f.first_free <= c.cohort_recharge_date THEN 1 ELSE 0 END), 0)::BIGINT AS is_free_consultation_taken
  FROM keys c LEFT JOIN co x ON x.user_id = c.user_id
       AND x.d BETWEEN c.cohort_recharge_date - 7 AND c.cohort_recharge_date - 1
  LEFT JOIN free f ON f.user_id = c.user_id
  GROUP BY c.user_id, c.cohort_recharge_date
),
cn AS (SELECT lower(trim(country)) AS k, trim(country) AS sp, count(*) AS n FROM app_users WHERE country IS NOT NULL GROUP BY 1, 2),
cbest AS (SELECT k, sp FROM (SELECT *, row_number() OVER (PARTITION BY k ORDER BY n DESC, sp) AS rn FROM cn) WHERE rn = 1),
dn AS (SELECT lower(trim(device_type)) AS k, trim(device_type) AS sp, count(*) AS n FROM app_users WHERE device_type IS NOT NULL GROUP BY 1, 2),
dbest AS (SELECT k, sp FROM (SELECT *, row_number() OVER (PARTITION BY k ORDER BY n DESC, sp) AS rn FROM dn) WHERE rn = 1),
profiles AS (
  SELECT u.user_id, CAST(u.signup_ts AS DATE) AS signup_date, cb.sp AS country, db.sp AS device_type,
         trim(u.city_tier) AS city_tier, u.push_enabled,
         CASE WHEN u.campaign_code IS NULL THEN 'Organic' ELSE c.acquisition_source END AS acquisition_source,
         coalesce(c.campaign_group, 'Unmapped') AS campaign_group
  FROM app_users u
  LEFT JOIN cbest cb ON cb.k = lower(trim(u.country))
  LEFT JOIN dbest db ON db.k = lower(trim(u.device_type))
  LEFT JOIN campaigns c ON c.campaign_code = u.campaign_code
),
prof AS (
  SELECT c.user_id, c.cohort_recharge_date,
         (c.cohort_recharge_date - p.signup_date)::BIGINT AS days_since_signup,
         p.push_enabled::BIGINT AS has_push_enabled, p.country, p.device_type, p.acquisition_source,
         p.campaign_group, p.city_tier
  FROM keys c LEFT JOIN profiles p ON p.user_id = c.user_id
)
SELECT r.user_id, r.cohort_recharge_date, recharge_amount_on_day, recharge_count_on_day, wallet_balance_after_recharge, days_since_signup, lifetime_recharge_count_before_day, lifetime_recharge_amount_before_day, sessions_last_7d, app_launches_last_7d, notifications_clicked_last_7d, consultations_last_7d, paid_consult_minutes_last_7d, avg_consult_rating, has_used_coupon_on_day, has_done_promo_recharge, is_free_consultation_taken, has_push_enabled, country, device_type, acquisition_source, campaign_group, city_tier, CASE WHEN n.nd <= n.cohort_recharge_date + 7 THEN 1 WHEN n.cohort_recharge_date + 7 <= (SELECT ld FROM lastday) THEN 0 END::BIGINT AS future_recharged
FROM keys k JOIN rech r USING (user_id, cohort_recharge_date) JOIN nxt n USING (user_id, cohort_recharge_date)
JOIN eng USING (user_id, cohort_recharge_date) JOIN cons USING (user_id, cohort_recharge_date) JOIN prof USING (user_id, cohort_recharge_date)
