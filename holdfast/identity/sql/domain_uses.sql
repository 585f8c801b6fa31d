-- One row per raw event or ticket whose address has a domain.
SELECT source, org_id, as_domain AS email_domain, seen_on
FROM (
    SELECT 'events', org_id, admin_email, event_date FROM user_activity_events
    UNION ALL SELECT 'tickets', org_id::VARCHAR, requester_email, created_date FROM support_tickets
) uses(source, org_id, raw, seen_on)
JOIN text_forms USING (raw)
WHERE as_domain IS NOT NULL
