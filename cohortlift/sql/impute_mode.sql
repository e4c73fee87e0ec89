WITH d AS (SELECT user_id, cohort_recharge_date, CASE WHEN isnan(recharge_amount_on_day) THEN NULL ELSE recharge_amount_on_day END AS recharge_amount_on_day, recharge_count_on_day, CASE WHEN isnan(wallet_balance_after_recharge) THEN NULL ELSE wallet_balance_after_recharge END AS wallet_balance_after_recharge, days_since_signup, lifetime_recharge_count_before_day, CASE WHEN isnan(lifetime_recharge_amount_before_day) THEN NULL ELSE lifetime_recharge_amount_before_day END AS lifetime_recharge_amount_before_day, sessions_last_7d, app_launches_last_7d, notifications_clicked_last_7d, consultations_last_7d, CASE WHEN isnan(paid_consult_minutes_last_7d) THEN NULL ELSE paid_consult_minutes_last_7d END AS paid_consult_minutes_last_7d, CASE WHEN isnan(avg_consult_rating) THEN NULL ELSE avg_consult_rating END AS avg_consult_rating, has_used_coupon_on_day, has_done_promo_recharge, is_free_consultation_taken, has_push_enabled, CASE WHEN country IN ('') THEN NULL ELSE country END AS country, CASE WHEN device_type IN ('') THEN NULL ELSE device_type END AS device_type, CASE WHEN acquisition_source IN ('') THEN NULL ELSE acquisition_source END AS acquisition_source, CASE WHEN campaign_group IN ('') THEN NULL ELSE campaign_group END AS campaign_group, CASE WHEN city_tier IN ('') THEN NULL ELSE city_tier END AS city_tier, future_recharged FROM (SELECT DISTINCT * FROM cohort_train)),
l AS (SELECT 'country' AS feature, 0 AS pos, country AS v FROM d
  UNION ALL SELECT 'device_type' AS feature, 1 AS pos, device_type AS v FROM d
  UNION ALL SELECT 'acquisition_source' AS feature, 2 AS pos, acquisition_source AS v FROM d
  UNION ALL SELECT 'campaign_group' AS feature, 3 AS pos, campaign_group AS v FROM d
  UNION ALL SELECT 'city_tier' AS feature, 4 AS pos, city_tier AS v FROM d),
c AS (SELECT feature, pos, v, count(*) AS n FROM l WHERE v IS NOT NULL GROUP BY feature, pos, v),
b AS (SELECT feature, v, n FROM (SELECT *, row_number() OVER (PARTITION BY feature ORDER BY n DESC, v) AS rn FROM c) WHERE rn = 1),
f AS (SELECT DISTINCT feature, pos FROM l)
SELECT f.feature, b.v AS fill_value, coalesce(b.n, 0)::BIGINT AS rows FROM f LEFT JOIN b USING (feature) ORDER BY f.pos
