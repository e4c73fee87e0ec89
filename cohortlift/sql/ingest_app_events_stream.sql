SELECT DISTINCT event_id, user_id, event_ts, CAST(event_ts AS DATE) AS event_date,
       lower(trim(event_type)) AS event_type, session_id, app_version, props, received_at
FROM app_events
