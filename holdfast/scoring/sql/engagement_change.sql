SELECT account_id, engagement_change_pct FROM engagement_signal
