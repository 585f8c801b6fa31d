WITH observed AS (
    SELECT account_id, name, value
    FROM (
        SELECT account_id, COLUMNS('sinal_.*'), churn_score, churned::INTEGER AS churned
        FROM gold_scores LEFT JOIN account_outcomes USING (account_id)
        UNION ALL BY NAME SELECT NULL AS account_id
    ) UNPIVOT INCLUDE NULLS (
        value FOR name IN (sinal_engajamento, sinal_suporte, sinal_contrato, sinal_crm, churn_score, churned))
)
SELECT a.name AS variable_a, b.name AS variable_b, count(a.value + b.value) AS accounts,
       nullif(corr(a.value, b.value), 'NaN'::DOUBLE) AS correlation
FROM observed a JOIN observed b ON a.account_id IS NOT DISTINCT FROM b.account_id AND a.name < b.name
GROUP BY variable_a, variable_b
