SELECT * FROM gold_scores JOIN account_outcomes USING (account_id) WHERE churned IS NOT NULL
