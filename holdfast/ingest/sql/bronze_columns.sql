-- Each loadable column with its place and the kind of value that it holds.
SELECT table_name, column_name, column_no, CASE
    WHEN column_name IN ('auto_renew', 'reopened') THEN 'boolean'
    WHEN ends_with(column_name, '_date') THEN 'date'
    WHEN column_name = 'event_time' THEN 'time'
    WHEN column_name = 'employee_count' THEN 'digits'
    WHEN column_name IN ('mrr', 'arr') THEN 'money'
    WHEN column_name IN ('health_score', 'nps_score', 'duration_sec', 'resolution_days', 'satisfaction') THEN 'int'
    WHEN column_name = 'org_id' AND table_name = 'support_tickets' THEN 'bigint'
    ELSE 'text' END AS kind,
    kind IN ('digits', 'money', 'int', 'bigint') AS is_number,
    column_no > 1 AND (column_name IN ('company_name', 'account_id', 'org_id') OR ends_with(column_name, '_email'))
        AS required
FROM (
    SELECT table_name, unnest(names) AS column_name, generate_subscripts(names, 1) AS column_no
    FROM (VALUES
        ('crm_accounts', ['account_id', 'company_name', 'billing_email', 'segment', 'industry', 'country',
            'employee_count', 'plan', 'mrr', 'status', 'cs_owner', 'created_date', 'health_score', 'nps_score',
            'last_qbr_date']),
        ('crm_contracts', ['contract_id', 'account_id', 'plan', 'start_date', 'end_date', 'arr', 'renewal_status',
            'payment_status', 'auto_renew', 'contract_owner']),
        ('user_activity_events', ['event_id', 'org_id', 'admin_email', 'user_id', 'event_type', 'event_date',
            'event_time', 'session_id', 'platform', 'feature_module', 'duration_sec']),
        ('support_tickets', ['ticket_id', 'org_id', 'requester_email', 'subject', 'category', 'priority', 'status',
            'created_date', 'resolved_date', 'resolution_days', 'satisfaction', 'assigned_agent', 'reopened'])
    ) layouts(table_name, names)
)
