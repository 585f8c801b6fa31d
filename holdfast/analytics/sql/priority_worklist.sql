SELECT
    row_number() OVER calling AS priority_no, account_id, risk_rank, churn_score, mrr,
    (sum(ifnull(mrr, 0)) OVER calling)::DECIMAL(20, 2) AS running_mrr
FROM gold_scores
WINDOW calling AS (ORDER BY churn_score DESC, mrr DESC NULLS FIRST, account_id)
