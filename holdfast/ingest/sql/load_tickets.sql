SELECT
    v['ticket_id'] AS ticket_id, v['org_id']::BIGINT AS org_id, v['requester_email'] AS requester_email,
    v['subject'] AS subject, v['category'] AS category, v['priority'] AS priority, v['status'] AS status,
    v['created_date']::DATE AS created_date, v['resolved_date']::DATE AS resolved_date,
    v['resolution_days']::INTEGER AS resolution_days, v['satisfaction']::INTEGER AS satisfaction,
    v['assigned_agent'] AS assigned_agent, v['reopened']::BOOLEAN AS reopened, ingested_at
FROM loaded_rows
WHERE table_name = 'support_tickets'
