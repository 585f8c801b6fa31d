SELECT
    backlog_date, priority,
    count(*) FILTER (created_date = backlog_date) AS opened,
    count(*) FILTER (resolved_date = backlog_date) AS resolved,
    count(*) FILTER (created_date <= backlog_date AND (resolved_date <= backlog_date) IS NOT TRUE) AS backlog
FROM (
    SELECT priority, created_date, resolved_date, DATE '2024-01-01' + unnest(range(91))::INTEGER AS backlog_date
    FROM silver_tickets
    WHERE created_date IS NOT NULL AND (resolved_date < created_date) IS NOT TRUE
)
GROUP BY backlog_date, priority
