SELECT DISTINCT cs_owner FROM gold_scores WHERE cs_owner IS NOT NULL
