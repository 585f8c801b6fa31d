SELECT * EXCLUDE (
    segment,
    events_last_30d,
    engagement_change_pct,
    active_users_30d,
    open_critical_tickets,
    avg_csat_90d,
)
FROM gold_scores
