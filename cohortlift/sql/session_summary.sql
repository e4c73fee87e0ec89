WITH ev AS (
  SELECT DISTINCT event_id, user_id, event_ts, lower(trim(event_type)) AS t, session_id
  FROM app_events WHERE session_id IS NOT NULL
)
SELECT session_id, min(user_id) AS user_id, min(event_ts) AS started_at, max(event_ts) AS ended_at,
       floor((epoch_us(max(event_ts)) - epoch_us(min(event_ts))) / 1000000)::BIGINT AS duration_seconds,
       count(DISTINCT event_id)::BIGINT AS events,
       count(DISTINCT CASE WHEN t = 'app_launch' THEN event_id END)::BIGINT AS app_launches,
       count(DISTINCT CASE WHEN t = 'screen_view' THEN event_id END)::BIGINT AS screen_views
FROM ev GROUP BY session_id
