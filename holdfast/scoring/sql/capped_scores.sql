SELECT account_id, sinal_engajamento + sinal_suporte + sinal_contrato + sinal_crm AS points,
       least(points, 100) AS churn_score
FROM account_signals
