WITH d AS (SELECT user_id, cohort_recharge_date, CASE WHEN isnan(recharge_amount_on_day) THEN NULL ELSE recharge_amount_on_day END AS recharge_amount_on_day, recharge_count_on_day, CASE WHEN isnan(wallet_balance_after_recharge) THEN NULL ELSE wallet_balance_after_recharge END AS wallet_balance_after_recharge, days_since_signup, lifetime_recharge_count_before_day, CASE WHEN isnan(lifetime_recharge_amount_before_day) THEN NULL ELSE lifetime_recharge_amount_before_day END AS lifetime_recharge_amount_before_day, sessions_last_7d, app_launches_last_7d, notifications_clicked_last_7d, consultations_last_7d, CASE WHEN isnan(paid_consult_minutes_last_7d) THEN NULL ELSE paid_consult_minutes_last_7d END AS paid_consult_minutes_last_7d, CASE WHEN isnan(avg_consult_rating) THEN NULL ELSE avg_consult_rating END AS avg_consult_rating, has_used_coupon_on_day, has_done_promo_recharge, is_free_consultation_taken, has_push_enabled, nullif(country, '') AS country, nullif(device_type, '') AS device_type, nullif(acquisition_source, '') AS acquisition_source, nullif(campaign_group, '') AS campaign_group, nullif(city_tier, '') AS city_tier FROM (SELECT DISTINCT * FROM cohort_train)),
nl AS (SELECT 'recharge_amount_on_day' AS feature, recharge_amount_on_day::DOUBLE AS v FROM d
  UNION ALL SELECT 'recharge_count_on_day' AS feature, recharge_count_on_day::DOUBLE AS v FROM d
  UNION ALL SELECT 'wallet_balance_after_recharge' AS feature, wallet_balance_after_recharge::DOUBLE AS v FROM d
  UNION ALL SELECT 'days_since_signup' AS feature, days_since_signup::DOUBLE AS v FROM d
  UNION ALL SELECT 'lifetime_recharge_count_before_day' AS feature, lifetime_recharge_count_before_day::DOUBLE AS v FROM d
  UNION ALL SELECT 'lifetime_recharge_amount_before_day' AS feature, lifetime_recharge_amount_before_day::DOUBLE AS v FROM d
  UNION ALL SELECT 'sessions_last_7d' AS feature, sessions_last_7d::DOUBLE AS v FROM d
  UNION ALL SELECT 'app_launches_last_7d' AS feature, app_launches_last_7d::DOUBLE AS v FROM d
  UNION ALL SELECT 'notifications_clicked_last_7d' AS feature, notifications_clicked_last_7d::DOUBLE AS v FROM d
  UNION ALL SELECT 'consultations_last_7d' AS feature, consultations_last_7d::DOUBLE AS v FROM d
  UNION ALL SELECT 'paid_consult_minutes_last_7d' AS feature, paid_consult_minutes_last_7d::DOUBLE AS v FROM d
  UNION ALL SELECT 'avg_consult_rating' AS feature, avg_consult_rating::DOUBLE AS v FROM d
  UNION ALL SELECT 'has_used_coupon_on_day' AS feature, has_used_coupon_on_day::DOUBLE AS v FROM d
  UNION ALL SELECT 'has_done_promo_recharge' AS feature, has_done_promo_recharge::DOUBLE AS v FROM d
  UNION ALL SELECT 'is_free_consultation_taken' AS feature, is_free_consultation_taken::DOUBLE AS v FROM d
  UNION ALL SELECT 'has_push_enabled' AS feature, has_push_enabled::DOUBLE AS v FROM d),
med AS (SELECT feature, median(v) AS m FROM nl GROUP BY feature),
cl AS (SELECT 'country' AS feature, 0 AS pos, country AS v FROM d
  UNION ALL SELECT 'device_type' AS feature, 1 AS pos, device_type AS v FROM d
  UNION ALL SELECT 'acquisition_source' AS feature, 2 AS pos, acquisition_source AS v FROM d
  UNION ALL SELECT 'campaign_group' AS feature, 3 AS pos, campaign_group AS v FROM d
  UNION ALL SELECT 'city_tier' AS feature, 4 AS pos, city_tier AS v FROM d),
cnt AS (SELECT feature, v, count(*) AS n FROM cl WHERE v IS NOT NULL GROUP BY feature, v),
best AS (SELECT feature, v FROM (SELECT *, row_number() OVER (PARTITION BY feature ORDER BY n DESC, v) AS rn FROM cnt) WHERE rn = 1),
modes AS (SELECT f.feature, best.v AS fill_value FROM (SELECT DISTINCT feature FROM cl) f LEFT JOIN best USING (feature)),
vocab AS (SELECT DISTINCT 'country' AS feature, coalesce(d.country, m.fill_value) AS value FROM d, modes m WHERE m.feature = 'country'
  UNION ALL SELECT DISTINCT 'device_type' AS feature, coalesce(d.device_type, m.fill_value) AS value FROM d, modes m WHERE m.feature = 'device_type'
  UNION ALL SELECT DISTINCT 'acquisition_source' AS feature, coalesce(d.acquisition_source, m.fill_value) AS value FROM d, modes m WHERE m.feature = 'acquisition_source'
  UNION ALL SELECT DISTINCT 'campaign_group' AS feature, coalesce(d.campaign_group, m.fill_value) AS value FROM d, modes m WHERE m.feature = 'campaign_group'
  UNION ALL SELECT DISTINCT 'city_tier' AS feature, coalesce(d.city_tier, m.fill_value) AS value FROM d, modes m WHERE m.feature = 'city_tier'),
s AS (SELECT user_id, cohort_recharge_date, CASE WHEN isnan(recharge_amount_on_day) THEN NULL ELSE recharge_amount_on_day END AS recharge_amount_on_day, recharge_count_on_day, CASE WHEN isnan(wallet_balance_after_recharge) THEN NULL ELSE wallet_balance_after_recharge END AS wallet_balance_after_recharge, days_since_signup, lifetime_recharge_count_before_day, CASE WHEN isnan(lifetime_recharge_amount_before_day) THEN NULL ELSE lifetime_recharge_amount_before_day END AS lifetime_recharge_amount_before_day, sessions_last_7d, app_launches_last_7d, notifications_clicked_last_7d, consultations_last_7d, CASE WHEN isnan(paid_consult_minutes_last_7d) THEN NULL ELSE paid_consult_minutes_last_7d END AS paid_consult_minutes_last_7d, CASE WHEN isnan(avg_consult_rating) THEN NULL ELSE avg_consult_rating END AS avg_consult_rating, has_used_coupon_on_day, has_done_promo_recharge, is_free_consultation_taken, has_push_enabled, nullif(country, '') AS country, nullif(device_type, '') AS device_type, nullif(acquisition_source, '') AS acquisition_source, nullif(campaign_group, '') AS campaign_group, nullif(city_tier, '') AS city_tier FROM (SELECT DISTINCT * FROM cohort_score)),
nums AS (SELECT user_id, cohort_recharge_date, [coalesce(recharge_amount_on_day::DOUBLE, (SELECT m FROM med WHERE feature = 'recharge_amount_on_day')), coalesce(recharge_count_on_day::DOUBLE, (SELECT m FROM med WHERE feature = 'recharge_count_on_day')), coalesce(wallet_balance_after_recharge::DOUBLE, (SELECT m FROM med WHERE feature = 'wallet_balance_after_recharge')), coalesce(days_since_signup::DOUBLE, (SELECT m FROM med WHERE feature = 'days_since_signup')), coalesce(lifetime_recharge_count_before_day::DOUBLE, (SELECT m FROM med WHERE feature = 'lifetime_recharge_count_before_day')), coalesce(lifetime_recharge_amount_before_day::DOUBLE, (SELECT m FROM med WHERE feature = 'lifetime_recharge_amount_before_day')), coalesce(sessions_last_7d::DOUBLE, (SELECT m FROM med WHERE feature = 'sessions_last_7d')), coalesce(app_launches_last_7d::DOUBLE, (SELECT m FROM med WHERE feature = 'app_launches_last_7d')), coalesce(notifications_clicked_last_7d::DOUBLE, (SELECT m FROM med WHERE feature = 'notifications_clicked_last_7d')), coalesce(consultations_last_7d::DOUBLE, (SELECT m FROM med WHERE feature = 'consultations_last_7d')), coalesce(paid_consult_minutes_last_7d::DOUBLE, (SELECT m FROM med WHERE feature = 'paid_consult_minutes_last_7d')), coalesce(avg_consult_rating::DOUBLE, (SELECT m FROM med WHERE feature = 'avg_consult_rating')), coalesce(has_used_coupon_on_day::DOUBLE, (SELECT m FROM med WHERE feature = 'has_used_coupon_on_day')), coalesce(has_done_promo_recharge::DOUBLE, (SELECT m FROM med WHERE feature = 'has_done_promo_recharge')), coalesce(is_free_consultation_taken::DOUBLE, (SELECT m FROM med WHERE feature = 'is_free_consultation_taken')), coalesce(has_push_enabled::DOUBLE, (SELECT m FROM med WHERE feature = 'has_push_enabled'))] AS numeric_part FROM s),
sl AS (SELECT s.user_id, s.cohort_recharge_date, 'country' AS feature, 0 AS pos, coalesce(s.country, m.fill_value) AS value FROM s, modes m WHERE m.feature = 'country'
  UNION ALL SELECT s.user_id, s.cohort_recharge_date, 'device_type' AS feature, 1 AS pos, coalesce(s.device_type, m.fill_value) AS value FROM s, modes m WHERE m.feature = 'device_type'
  UNION ALL SELECT s.user_id, s.cohort_recharge_date, 'acquisition_source' AS feature, 2 AS pos, coalesce(s.acquisition_source, m.fill_value) AS value FROM s, modes m WHERE m.feature = 'acquisition_source'
  UNION ALL SELECT s.user_id, s.cohort_recharge_date, 'campaign_group' AS feature, 3 AS pos, coalesce(s.campaign_group, m.fill_value) AS value FROM s, modes m WHERE m.feature = 'campaign_group'
  UNION ALL SELECT s.user_id, s.cohort_recharge_date, 'city_tier' AS feature, 4 AS pos, coalesce(s.city_tier, m.fill_value) AS value FROM s, modes m WHERE m.feature = 'city_tier'),
ind AS (SELECT sl.user_id, sl.cohort_recharge_date, sl.pos,
               list(CASE WHEN sl.value = v.value THEN 1.0 ELSE 0.0 END::DOUBLE ORDER BY v.value) AS part
        FROM sl JOIN vocab v ON v.feature = sl.feature AND v.value IS NOT NULL
        GROUP BY sl.user_id, sl.cohort_recharge_date, sl.pos),
cats AS (SELECT user_id, cohort_recharge_date, flatten(list(part ORDER BY pos)) AS categorical_part
         FROM ind GROUP BY user_id, cohort_recharge_date)
SELECT n.user_id, n.cohort_recharge_date, list_concat(n.numeric_part, c.categorical_part) AS features
FROM nums n JOIN cats c USING (user_id, cohort_recharge_date)
