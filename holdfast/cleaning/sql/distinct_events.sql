SELECT DISTINCT ON (org_id, user_id, event_type, event_date, event_time) *
FROM user_activity_events
ORDER BY ingested_at DESC, event_id
