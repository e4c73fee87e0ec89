WITH ev AS (
  SELECT DISTINCT event_id, user_id, CAST(event_ts AS DATE) AS event_date, lower(trim(event_type)) AS t, session_id
  FROM app_events WHERE user_id IS NOT NULL
)
SELECT user_id, event_date, count(DISTINCT event_id)::BIGINT AS events, count(DISTINCT session_id)::BIGINT AS sessions,
       count(DISTINCT CASE WHEN t = 'app_launch' THEN event_id END)::BIGINT AS app_launches,
       count(DISTINCT CASE WHEN t = 'notification_click' THEN event_id END)::BIGINT AS notification_clicks
FROM ev GROUP BY user_id, event_date
