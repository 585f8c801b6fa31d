SELECT
    t.account_id,
    count(c.ticket_id) AS open_critical_tickets,
    count(if(t.reopened AND age <= 30, 1, NULL)) AS reopened_tickets_30d,
    (sum(rating) * 20 // nullif(count(rating), 0) * 0.05)::DECIMAL(18, 1) AS avg_csat_90d,
    CASE WHEN open_critical_tickets >= 3 THEN 25 WHEN open_critical_tickets >= 1 THEN 15 ELSE 0 END
        + CASE WHEN reopened_tickets_30d >= 2 THEN 5 WHEN reopened_tickets_30d >= 1 THEN 3 ELSE 0 END AS sinal_suporte
FROM (
    SELECT *, DATE '2024-03-31' - created_date AS age, if(age <= 90, satisfaction, NULL) AS rating FROM silver_tickets
) t
LEFT JOIN open_critical c ON c.ticket_id = t.ticket_id
GROUP BY t.account_id
