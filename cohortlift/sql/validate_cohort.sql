WITH d AS (SELECT DISTINCT * FROM cohort_train),
k AS (SELECT *, count(*) OVER (PARTITION BY user_id, cohort_recharge_date) AS kn FROM d)
SELECT user_id, cohort_recharge_date, 'null_user_id' AS reason FROM k WHERE user_id IS NULL
UNION ALL SELECT user_id, cohort_recharge_date, 'null_cohort_date' FROM k WHERE cohort_recharge_date IS NULL
UNION ALL SELECT user_id, cohort_recharge_date, 'bad_label' FROM k WHERE future_recharged IS NULL OR future_recharged NOT IN (0, 1)
UNION ALL SELECT user_id, cohort_recharge_date, 'duplicate_key' FROM k
          WHERE user_id IS NOT NULL AND cohort_recharge_date IS NOT NULL AND kn > 1
UNION ALL SELECT user_id, cohort_recharge_date, 'negative_value' FROM k WHERE coalesce(recharge_amount_on_day < 0 OR recharge_count_on_day < 0 OR wallet_balance_after_recharge < 0 OR lifetime_recharge_count_before_day < 0 OR lifetime_recharge_amount_before_day < 0 OR sessions_last_7d < 0 OR app_launches_last_7d < 0 OR notifications_clicked_last_7d < 0 OR consultations_last_7d < 0 OR paid_consult_minutes_last_7d < 0, false)
