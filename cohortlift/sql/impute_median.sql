WITH d AS (SELECT user_id, cohort_recharge_date, CASE WHEN isnan(recharge_amount_on_day) THEN NULL ELSE recharge_amount_on_day END AS recharge_amount_on_day, recharge_count_on_day, CASE WHEN isnan(wallet_balance_after_recharge) THEN NULL ELSE wallet_balance_after_recharge END AS wallet_balance_after_recharge, days_since_signup, lifetime_recharge_count_before_day, CASE WHEN isnan(lifetime_recharge_amount_before_day) THEN NULL ELSE lifetime_recharge_amount_before_day END AS lifetime_recharge_amount_before_day, sessions_last_7d, app_launches_last_7d, notifications_clicked_last_7d, consultations_last_7d, CASE WHEN isnan(paid_consult_minutes_last_7d) THEN NULL ELSE paid_consult_minutes_last_7d END AS paid_consult_minutes_last_7d, CASE WHEN isnan(avg_consult_rating) THEN NULL ELSE avg_consult_rating END AS avg_consult_rating, has_used_coupon_on_day, has_done_promo_recharge, is_free_consultation_taken, has_push_enabled, CASE WHEN country IN ('') THEN NULL ELSE country END AS country, CASE WHEN device_type IN ('') THEN NULL ELSE device_type END AS device_type, CASE WHEN acquisition_source IN ('') THEN NULL ELSE acquisition_source END AS acquisition_source, CASE WHEN campaign_group IN ('') THEN NULL ELSE campaign_group END AS campaign_group, CASE WHEN city_tier IN ('') THEN NULL ELSE city_tier END AS city_tier, future_recharged FROM (SELECT DISTINCT * FROM cohort_train)),
l AS (SELECT 'recharge_amount_on_day' AS feature, 0 AS pos, recharge_amount_on_day::DOUBLE AS v FROM d
  UNION ALL SELECT 'recharge_count_on_day' AS feature, 1 AS pos, recharge_count_on_day::DOUBLE AS v FROM d
  UNION ALL SELECT 'wallet_balance_after_recharge' AS feature, 2 AS pos, wallet_balance_after_recharge::DOUBLE AS v FROM d
  UNION ALL SELECT 'days_since_signup' AS feature, 3 AS pos, days_since_signup::DOUBLE AS v FROM d
  UNION ALL SELECT 'lifetime_recharge_count_before_day' AS feature, 4 AS pos, lifetime_recharge_count_before_day::DOUBLE AS v FROM d
  UNION ALL SELECT 'lifetime_recharge_amount_before_day' AS feature, 5 AS pos, lifetime_recharge_amount_before_day::DOUBLE AS v FROM d
  UNION ALL SELECT 'sessions_last_7d' AS feature, 6 AS pos, sessions_last_7d::DOUBLE AS v FROM d
  UNION ALL SELECT 'app_launches_last_7d' AS feature, 7 AS pos, app_launches_last_7d::DOUBLE AS v FROM d
  UNION ALL SELECT 'notifications_clicked_last_7d' AS feature, 8 AS pos, notifications_clicked_last_7d::DOUBLE AS v FROM d
  UNION ALL SELECT 'consultations_last_7d' AS feature, 9 AS pos, consultations_last_7d::DOUBLE AS v FROM d
  UNION ALL SELECT 'paid_consult_minutes_last_7d' AS feature, 10 AS pos, paid_consult_minutes_last_7d::DOUBLE AS v FROM d
  UNION ALL SELECT 'avg_consult_rating' AS feature, 11 AS pos, avg_consult_rating::DOUBLE AS v FROM d
  UNION ALL SELECT 'has_used_coupon_on_day' AS feature, 12 AS pos, has_used_coupon_on_day::DOUBLE AS v FROM d
  UNION ALL SELECT 'has_done_promo_recharge' AS feature, 13 AS pos, has_done_promo_recharge::DOUBLE AS v FROM d
  UNION ALL SELECT 'is_free_consultation_taken' AS feature, 14 AS pos, is_free_consultation_taken::DOUBLE AS v FROM d
  UNION ALL SELECT 'has_push_enabled' AS feature, 15 AS pos, has_push_enabled::DOUBLE AS v FROM d)
SELECT feature, median(v) AS fill_value, count(v)::BIGINT AS non_null FROM l GROUP BY feature, pos ORDER BY pos
