SELECT
    CASE
        WHEN earlier.account_id IS NULL THEN 'gained'
        WHEN later.account_id IS NULL THEN 'lost'
        ELSE ['contraction', 'unchanged', 'expansion'][2 + sign(ifnull(later.mrr, 0) - ifnull(earlier.mrr, 0))]
    END AS movement,
    risk_level,
    count(*) AS accounts,
    sum(ifnull(earlier.mrr, 0))::DECIMAL(20, 2) AS mrr_before,
    sum(ifnull(later.mrr, 0))::DECIMAL(20, 2) AS mrr_after,
    (mrr_after - mrr_before)::DECIMAL(20, 2) AS mrr_change
FROM gold_scores earlier
FULL JOIN (
    SELECT * FROM load_accounts WHERE contains(billing_email, '@') AND lower(trim(status, ' ')) IN ('active', 'at risk')
) later ON later.account_id = earlier.account_id
GROUP BY movement, risk_level
