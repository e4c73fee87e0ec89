SELECT user_id,
       cohort_recharge_date,
       CASE WHEN isnan(recharge_amount_on_day) THEN NULL ELSE recharge_amount_on_day END AS recharge_amount_on_day,
       recharge_count_on_day,
       CASE WHEN isnan(wallet_balance_after_recharge) THEN NULL ELSE wallet_balance_after_recharge END AS wallet_balance_after_recharge,
       days_since_signup,
       lifetime_recharge_count_before_day,
       CASE WHEN isnan(lifetime_recharge_amount_before_day) THEN NULL ELSE lifetime_recharge_amount_before_day END AS lifetime_recharge_amount_before_day,
       sessions_last_7d,
       app_launches_last_7d,
       notifications_clicked_last_7d,
       consultations_last_7d,
       CASE WHEN isnan(paid_consult_minutes_last_7d) THEN NULL ELSE paid_consult_minutes_last_7d END AS paid_consult_minutes_last_7d,
       CASE WHEN isnan(avg_consult_rating) THEN NULL ELSE avg_consult_rating END AS avg_consult_rating,
       has_used_coupon_on_day,
       has_done_promo_recharge,
       is_free_consultation_taken,
       has_push_enabled,
       CASE WHEN country IN ('', 'NA', 'N/A', 'null', 'NaN') THEN NULL ELSE country END AS country,
       CASE WHEN device_type IN ('', 'NA', 'N/A', 'null', 'NaN') THEN NULL ELSE device_type END AS device_type,
       CASE WHEN acquisition_source IN ('', 'NA', 'N/A', 'null', 'NaN') THEN NULL ELSE acquisition_source END AS acquisition_source,
       CASE WHEN campaign_group IN ('', 'NA', 'N/A', 'null', 'NaN') THEN NULL ELSE campaign_group END AS campaign_group,
       CASE WHEN city_tier IN ('', 'NA', 'N/A', 'null', 'NaN') THEN NULL ELSE city_tier END AS city_tier,
       future_recharged
FROM (SELECT DISTINCT * FROM cohort_train)
