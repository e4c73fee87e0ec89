WITH d AS (SELECT DISTINCT * FROM cohort_train),
c AS (SELECT future_recharged, count(*) AS nc FROM d GROUP BY future_recharged)
SELECT d.user_id, d.cohort_recharge_date, d.future_recharged, (SELECT count(*) FROM d)::DOUBLE / (2 * c.nc) AS weight
FROM d JOIN c USING (future_recharged)
