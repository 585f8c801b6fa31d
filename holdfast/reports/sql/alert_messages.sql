-- The outbox, without the messages' bodies.
SELECT
    scope, cs_owner, if(scope = 'overall', 'manager@success.example', email) AS recipient,
    'Risco de Clientes — ' || if(
        scope = 'overall', 'Resumo Geral 31/03/2024',
        'Sua Carteira 31/03/2024 (' || n_alto || ' em risco alto)') AS subject,
    ifnull(report_name, 'churn_resumo_geral_20240331') AS report_name, n_alto, n_medio,
    'R$ ' || replace(format('{:,}', trunc(mrr_risco)::BIGINT), ',', '.') AS mrr_risco_text
FROM report_headline LEFT JOIN owner_addresses USING (cs_owner) LEFT JOIN report_names USING (cs_owner)
WHERE scope = 'overall' OR routed
