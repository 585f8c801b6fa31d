SELECT DISTINCT ON (e.org_id, e.user_id, e.event_type, e.event_date, e.event_time)
    event_id,
    account_id,
    org_id AS source_org_id,
    lower(trim(e.admin_email, ' ')) AS admin_email,
    trim(e.user_id, ' ') AS user_id,
    lower(trim(e.event_type, ' ')) AS event_type,
    event_date,
    event_time,
    session_id,
    lower(trim(e.platform, ' ')) AS platform,
    as_label AS feature_module,
    if(e.duration_sec >= 0, e.duration_sec, NULL) AS duration_sec,
    ingested_at
FROM past_events e
JOIN address_accounts ON address = e.admin_email
LEFT JOIN text_forms ON raw = e.feature_module
ORDER BY ingested_at DESC, event_id
