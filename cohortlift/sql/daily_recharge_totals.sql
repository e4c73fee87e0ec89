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
keys AS (SELECT 1 AS user_id, DATE '2026-01-01' AS cohort_recharge_date WHERE false),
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
)
SELECT s.recharge_date, p.country, count(DISTINCT s.recharge_id)::BIGINT AS recharges,
       count(DISTINCT s.user_id)::BIGINT AS users, sum(s.amount) AS amount
FROM success s LEFT JOIN profiles p ON p.user_id = s.user_id
GROUP BY s.recharge_date, p.country
