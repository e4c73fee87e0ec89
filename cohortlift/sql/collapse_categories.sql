WITH d AS (SELECT user_id, cohort_recharge_date, CASE WHEN isnan(recharge_amount_on_day) THEN NULL ELSE recharge_amount_on_day END AS recharge_amount_on_day, recharge_count_on_day, CASE WHEN isnan(wallet_balance_after_recharge) THEN NULL ELSE wallet_balance_after_recharge END AS wallet_balance_after_recharge, days_since_signup, lifetime_recharge_count_before_day, CASE WHEN isnan(lifetime_recharge_amount_before_day) THEN NULL ELSE lifetime_recharge_amount_before_day END AS lifetime_recharge_amount_before_day, sessions_last_7d, app_launches_last_7d, notifications_clicked_last_7d, consultations_last_7d, CASE WHEN isnan(paid_consult_minutes_last_7d) THEN NULL ELSE paid_consult_minutes_last_7d END AS paid_consult_minutes_last_7d, CASE WHEN isnan(avg_consult_rating) THEN NULL ELSE avg_consult_rating END AS avg_consult_rating, has_used_coupon_on_day, has_done_promo_recharge, is_free_consultation_taken, has_push_enabled, CASE WHEN country IN ('') THEN NULL ELSE country END AS country, CASE WHEN device_type IN ('') THEN NULL ELSE device_type END AS device_type, CASE WHEN acquisition_source IN ('') THEN NULL ELSE acquisition_source END AS acquisition_source, CASE WHEN campaign_group IN ('') THEN NULL ELSE campaign_group END AS campaign_group, CASE WHEN city_tier IN ('') THEN NULL ELSE city_tier END AS city_tier, future_recharged FROM (SELECT DISTINCT * FROM cohort_train)),
l AS (SELECT user_id, cohort_recharge_date, future_recharged, 'country' AS feature, coalesce(country, 'unknown') AS value FROM d
  UNION ALL SELECT user_id, cohort_recharge_date, future_recharged, 'device_type' AS feature, coalesce(device_type, 'unknown') AS value FROM d
  UNION ALL SELECT user_id, cohort_recharge_date, future_recharged, 'acquisition_source' AS feature, coalesce(acquisition_source, 'unknown') AS value FROM d
  UNION ALL SELECT user_id, cohort_recharge_date, future_recharged, 'campaign_group' AS feature, coalesce(campaign_group, 'unknown') AS value FROM d
  UNION ALL SELECT user_id, cohort_recharge_date, future_recharged, 'city_tier' AS feature, coalesce(city_tier, 'unknown') AS value FROM d),
c AS (SELECT feature, value, count(*) AS rows FROM l GROUP BY feature, value),
top AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY feature ORDER BY rows DESC, value) AS category_rank FROM c)
        WHERE category_rank <= 8),
coll AS (SELECT l.user_id, l.cohort_recharge_date, l.future_recharged, l.feature,
                CASE WHEN t.value IS NOT NULL THEN l.value ELSE 'Other' END AS value
         FROM l LEFT JOIN top t ON t.feature = l.feature AND t.value = l.value)
SELECT user_id, cohort_recharge_date, feature, value FROM coll
