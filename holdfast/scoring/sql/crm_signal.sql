SELECT account_id, health_score, nps_score, sinal_crm FROM live_accounts_with_crm_points
