SELECT
    account_id,
    (row_number() OVER (PARTITION BY account_id ORDER BY ingested_at, ticket_id))::INTEGER AS open_critical_tickets,
    if(open_critical_tickets = 1, 15, 25) AS points, ticket_id, ingested_at AS raised_at, cs_owner
FROM open_critical JOIN live_accounts USING (account_id)
QUALIFY open_critical_tickets IN (1, 3)
