WITH q AS (
  SELECT 1 AS position, 'user_id' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE user_id IS NULL)::BIGINT AS missing, count(DISTINCT CASE WHEN NOT user_id IS NULL THEN user_id END)::BIGINT AS distinct_values FROM cohort_train
  UNION ALL SELECT 2 AS position, 'cohort_recharge_date' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE cohort_recharge_date IS NULL)::BIGINT AS missing, count(DISTINCT CASE WHEN NOT cohort_recharge_date IS NULL THEN cohort_recharge_date END)::BIGINT AS distinct_values FROM cohort_train
  UNION ALL SELECT 3 AS position, 'recharge_amount_on_day' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE (recharge_amount_on_day IS NULL OR isnan(recharge_amount_on_day)))::BIGINT AS missing, count(DISTINCT CASE WHEN NOT (recharge_amount_on_day IS NULL OR isnan(recharge_amount_on_day)) THEN recharge_amount_on_day END)::BIGINT AS distinct_values FROM cohort_train
  UNION ALL SELECT 4 AS position, 'recharge_count_on_day' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE recharge_count_on_day IS NULL)::BIGINT AS missing, count(DISTINCT CASE WHEN NOT recharge_count_on_day IS NULL THEN recharge_count_on_day END)::BIGINT AS distinct_values FROM cohort_train
  UNION ALL SELECT 5 AS position, 'wallet_balance_after_recharge' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE (wallet_balance_after_recharge IS NULL OR isnan(wallet_balance_after_recharge)))::BIGINT AS missing, count(DISTINCT CASE WHEN NOT (wallet_balance_after_recharge IS NULL OR isnan(wallet_balance_after_recharge)) THEN wallet_balance_after_recharge END)::BIGINT AS distinct_values FROM cohort_train
  UNION ALL SELECT 6 AS position, 'days_since_signup' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE days_since_signup IS NULL)::BIGINT AS missing, count(DISTINCT CASE WHEN NOT days_since_signup IS NULL THEN days_since_signup END)::BIGINT AS distinct_values FROM cohort_train
  UNION ALL SELECT 7 AS position, 'lifetime_recharge_count_before_day' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE lifetime_recharge_count_before_day IS NULL)::BIGINT AS missing, count(DISTINCT CASE WHEN NOT lifetime_recharge_count_before_day IS NULL THEN lifetime_recharge_count_before_day END)::BIGINT AS distinct_values FROM cohort_train
  UNION ALL SELECT 8 AS position, 'lifetime_recharge_amount_before_day' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE (lifetime_recharge_amount_before_day IS NULL OR isnan(lifetime_recharge_amount_before_day)))::BIGINT AS missing, count(DISTINCT CASE WHEN NOT (lifetime_recharge_amount_before_day IS NULL OR isnan(lifetime_recharge_amount_before_day)) THEN lifetime_recharge_amount_before_day END)::BIGINT AS distinct_values FROM cohort_train
  UNION ALL SELECT 9 AS position, 'sessions_last_7d' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE sessions_last_7d IS NULL)::BIGINT AS missing, count(DISTINCT CASE WHEN NOT sessions_last_7d IS NULL THEN sessions_last_7d END)::BIGINT AS distinct_values FROM cohort_train
  UNION ALL SELECT 10 AS position, 'app_launches_last_7d' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE app_launches_last_7d IS NULL)::BIGINT AS missing, count(DISTINCT CASE WHEN NOT app_launches_last_7d IS NULL THEN app_launches_last_7d END)::BIGINT AS distinct_values FROM cohort_train
  UNION ALL SELECT 11 AS position, 'notifications_clicked_last_7d' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE notifications_clicked_last_7d IS NULL)::BIGINT AS missing, count(DISTINCT CASE WHEN NOT notifications_clicked_last_7d IS NULL THEN notifications_clicked_last_7d END)::BIGINT AS distinct_values FROM cohort_train
  UNION ALL SELECT 12 AS position, 'consultations_last_7d' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE consultations_last_7d IS NULL)::BIGINT AS missing, count(DISTINCT CASE WHEN NOT consultations_last_7d IS NULL THEN consultations_last_7d END)::BIGINT AS distinct_values FROM cohort_train
  UNION ALL SELECT 13 AS position, 'paid_consult_minutes_last_7d' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE (paid_consult_minutes_last_7d IS NULL OR isnan(paid_consult_minutes_last_7d)))::BIGINT AS missing, count(DISTINCT CASE WHEN NOT (paid_consult_minutes_last_7d IS NULL OR isnan(paid_consult_minutes_last_7d)) THEN paid_consult_minutes_last_7d END)::BIGINT AS distinct_values FROM cohort_train
  UNION ALL SELECT 14 AS position, 'avg_consult_rating' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE (avg_consult_rating IS NULL OR isnan(avg_consult_rating)))::BIGINT AS missing, count(DISTINCT CASE WHEN NOT (avg_consult_rating IS NULL OR isnan(avg_consult_rating)) THEN avg_consult_rating END)::BIGINT AS distinct_values FROM cohort_train
  UNION ALL SELECT 15 AS position, 'has_used_coupon_on_day' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE has_used_coupon_on_day IS NULL)::BIGINT AS missing, count(DISTINCT CASE WHEN NOT has_used_coupon_on_day IS NULL THEN has_used_coupon_on_day END)::BIGINT AS distinct_values FROM cohort_train
  UNION ALL SELECT 16 AS position, 'has_done_promo_recharge' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE has_done_promo_recharge IS NULL)::BIGINT AS missing, count(DISTINCT CASE WHEN NOT has_done_promo_recharge IS NULL THEN has_done_promo_recharge END)::BIGINT AS distinct_values FROM cohort_train
  UNION ALL SELECT 17 AS position, 'is_free_consultation_taken' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE is_free_consultation_taken IS NULL)::BIGINT AS missing, count(DISTINCT CASE WHEN NOT is_free_consultation_taken IS NULL THEN is_free_consultation_taken END)::BIGINT AS distinct_values FROM cohort_train
  UNION ALL SELECT 18 AS position, 'has_push_enabled' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE has_push_enabled IS NULL)::BIGINT AS missing, count(DISTINCT CASE WHEN NOT has_push_enabled IS NULL THEN has_push_enabled END)::BIGINT AS distinct_values FROM cohort_train
  UNION ALL SELECT 19 AS position, 'country' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE (country IS NULL OR country = ''))::BIGINT AS missing, count(DISTINCT CASE WHEN NOT (country IS NULL OR country = '') THEN country END)::BIGINT AS distinct_values FROM cohort_train
  UNION ALL SELECT 20 AS position, 'device_type' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE (device_type IS NULL OR device_type = ''))::BIGINT AS missing, count(DISTINCT CASE WHEN NOT (device_type IS NULL OR device_type = '') THEN device_type END)::BIGINT AS distinct_values FROM cohort_train
  UNION ALL SELECT 21 AS position, 'acquisition_source' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE (acquisition_source IS NULL OR acquisition_source = ''))::BIGINT AS missing, count(DISTINCT CASE WHEN NOT (acquisition_source IS NULL OR acquisition_source = '') THEN acquisition_source END)::BIGINT AS distinct_values FROM cohort_train
  UNION ALL SELECT 22 AS position, 'campaign_group' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE (campaign_group IS NULL OR campaign_group = ''))::BIGINT AS missing, count(DISTINCT CASE WHEN NOT (campaign_group IS NULL OR campaign_group = '') THEN campaign_group END)::BIGINT AS distinct_values FROM cohort_train
  UNION ALL SELECT 23 AS position, 'city_tier' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE (city_tier IS NULL OR city_tier = ''))::BIGINT AS missing, count(DISTINCT CASE WHEN NOT (city_tier IS NULL OR city_tier = '') THEN city_tier END)::BIGINT AS distinct_values FROM cohort_train
  UNION ALL SELECT 24 AS position, 'future_recharged' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE future_recharged IS NULL)::BIGINT AS missing, count(DISTINCT CASE WHEN NOT future_recharged IS NULL THEN future_recharged END)::BIGINT AS distinct_values FROM cohort_train
)
SELECT position::INTEGER AS position, column_name, rows, missing, distinct_values,
       (rows - (SELECT count(*) FROM (SELECT DISTINCT * FROM cohort_train)))::BIGINT AS repeated_rows
FROM q ORDER BY position
