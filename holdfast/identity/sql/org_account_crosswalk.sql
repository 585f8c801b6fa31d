SELECT
    source_system, source_org_id, first(account_id ORDER BY n DESC, account_id) AS account_id, max(n) AS account_rows,
    sum(n)::BIGINT AS row_count, count(*) AS accounts
FROM (
    SELECT 'events' AS source_system, source_org_id, account_id, count(*) AS n FROM silver_events GROUP BY ALL
    UNION ALL SELECT 'tickets', source_org_id::VARCHAR, account_id, count(*) FROM silver_tickets GROUP BY ALL
)
GROUP BY source_system, source_org_id
