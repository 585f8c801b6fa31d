SELECT *
FROM (VALUES
    ('crm_accounts', (SELECT count(*) FROM silver_accounts)),
    ('crm_contracts', (SELECT count(*) FROM silver_contracts)),
    ('user_activity_events', (SELECT count(*) FROM silver_events)),
    ('support_tickets', (SELECT count(*) FROM silver_tickets))
) counts(tabela, registros)
