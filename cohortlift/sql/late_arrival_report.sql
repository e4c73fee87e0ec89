WITH u AS (
  SELECT 'recharges' AS feed, recharge_ts AS h, ingested_at AS a FROM recharges
  UNION ALL SELECT 'app_events', event_ts, received_at FROM app_events
)
SELECT feed, CAST(a AS DATE) AS arrival_date, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE epoch_us(a) - epoch_us(h) > 3600000000)::BIGINT AS late_rows,
       floor(max(epoch_us(a) - epoch_us(h)) / 1000000)::BIGINT AS max_delay_seconds
FROM u GROUP BY feed, CAST(a AS DATE)
