SELECT
    v['event_id'] AS event_id, v['org_id'] AS org_id, v['admin_email'] AS admin_email, v['user_id'] AS user_id,
    v['event_type'] AS event_type, v['event_date']::DATE AS event_date, v['event_time'] AS event_time,
    v['session_id'] AS session_id, v['platform'] AS platform, v['feature_module'] AS feature_module,
    v['duration_sec']::INTEGER AS duration_sec, ingested_at
FROM loaded_rows
WHERE table_name = 'user_activity_events'
