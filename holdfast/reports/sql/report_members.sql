-- Each report with each of its accounts; an empty overall report has one row without an account.
SELECT r.*, a.* EXCLUDE (cs_owner)
FROM (
    SELECT 'owner' AS scope, * FROM report_names UNION ALL SELECT 'overall', NULL, 'churn_resumo_geral_20240331'
) r
LEFT JOIN level_flags a ON scope = 'overall' OR a.cs_owner = r.cs_owner
