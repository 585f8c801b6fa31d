SELECT
    category, priority, count(*) AS tickets, count(*) FILTER (reopened) AS reopened_tickets,
    count(resolution_days) AS timed_tickets,
    list_sort(list(resolution_days))[(timed_tickets + 1) // 2] AS median_days,
    list_sort(list(resolution_days))[(9 * timed_tickets + 9) // 10] AS p90_days,
    (sum(satisfaction) * 20 // nullif(count(satisfaction), 0) * 0.05)::DECIMAL(18, 1) AS avg_csat
FROM silver_tickets
GROUP BY category, priority
