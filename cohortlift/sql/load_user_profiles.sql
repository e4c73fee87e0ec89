WITH keys AS (SELECT 1 AS user_id, DATE '2026-01-01' AS cohort_recharge_date WHERE false),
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
SELECT * FROM profiles
