SELECT
    ticket_id,
    account_id,
    org_id AS source_org_id,
    lower(trim(t.requester_email, ' ')) AS requester_email,
    (SELECT as_name FROM text_forms WHERE raw = t.subject) AS subject,
    (SELECT as_label FROM text_forms WHERE raw = t.category) AS category,
    (SELECT as_label FROM text_forms WHERE raw = t.priority) AS priority,
    (SELECT as_label FROM text_forms WHERE raw = t.status) AS status,
    created_date,
    resolved_date,
    if(t.resolution_days >= 0, t.resolution_days, NULL) AS resolution_days,
    if(t.satisfaction BETWEEN 1 AND 5, t.satisfaction, NULL) AS satisfaction,
    (SELECT as_name FROM text_forms WHERE raw = t.assigned_agent) AS assigned_agent,
    reopened,
    ingested_at
FROM support_tickets t JOIN address_accounts ON address = t.requester_email
