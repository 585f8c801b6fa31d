-- Every distinct value of every raw text column, null included, with its number of rows.
SELECT table_name, column_name, raw, count(*) AS row_count
FROM (
    SELECT 'crm_accounts' AS table_name, column_name, raw
    FROM crm_accounts UNPIVOT INCLUDE NULLS (raw FOR column_name IN (
        account_id, company_name, billing_email, segment, industry, country, employee_count, plan, status, cs_owner))
    UNION ALL
    SELECT 'crm_contracts', column_name, raw
    FROM crm_contracts UNPIVOT INCLUDE NULLS (raw FOR column_name IN (
        contract_id, account_id, plan, renewal_status, payment_status, contract_owner))
    UNION ALL
    SELECT 'user_activity_events', column_name, raw
    FROM user_activity_events UNPIVOT INCLUDE NULLS (raw FOR column_name IN (
        event_id, org_id, admin_email, user_id, event_type, event_time, session_id, platform, feature_module))
    UNION ALL
    SELECT 'support_tickets', column_name, raw
    FROM support_tickets UNPIVOT INCLUDE NULLS (raw FOR column_name IN (
        ticket_id, requester_email, subject, category, priority, status, assigned_agent))
)
GROUP BY ALL
