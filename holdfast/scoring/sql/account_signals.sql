SELECT
    account_id,
    ifnull((SELECT sinal_engajamento FROM engagement_signal WHERE account_id = a.account_id), 30) AS sinal_engajamento,
    ifnull((SELECT sinal_suporte FROM support_signal WHERE account_id = a.account_id), 0) AS sinal_suporte,
    ifnull((SELECT sinal_contrato FROM contract_signal WHERE account_id = a.account_id), 0) AS sinal_contrato,
    sinal_crm
FROM crm_signal a
