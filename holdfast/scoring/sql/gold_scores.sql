-- The gold table without the time of the run.
SELECT
    risk_rank, account_id, company_name, segment, plan, mrr, status AS crm_status, cs_owner, risk_level, churn_score,
    points.* EXCLUDE (account_id),
    ifnull(events_last_30d, 0) AS events_last_30d, engagement_change_pct,
    ifnull(active_users_30d, 0) AS active_users_30d,
    ifnull(open_critical_tickets, 0) AS open_critical_tickets, avg_csat_90d,
    has_overdue IS TRUE AS has_overdue, contract_expiring_soon IS TRUE AS contract_expiring_soon,
    health_score, nps_score
FROM live_accounts
NATURAL JOIN account_signals points
NATURAL JOIN risk_levels
NATURAL JOIN risk_ranks
LEFT JOIN engagement_signal USING (account_id)
LEFT JOIN support_signal USING (account_id)
LEFT JOIN contract_flags USING (account_id)
