SELECT account_id, events_last_30d, events_prev_30d FROM engagement_signal
