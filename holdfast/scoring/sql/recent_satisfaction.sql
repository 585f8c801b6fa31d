SELECT account_id, avg_csat_90d FROM support_signal
