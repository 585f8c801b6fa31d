SELECT account_id, active_users_30d FROM engagement_signal
