SELECT account_id, cs_owner, ifnull(nullif(concat_ws(
    chr(10),
    if(sinal_engajamento >= 25, 'Agendar check-in de engajamento', NULL),
    if(sinal_suporte >= 15, 'Escalar tickets criticos', NULL),
    if(has_overdue, 'Contatar financeiro (overdue)', NULL),
    if(contract_expiring_soon, 'Iniciar renovacao contratual', NULL),
    if(sinal_crm >= 10, 'Pesquisa de satisfacao (NPS/Health)', NULL)
), ''), 'Monitorar') AS actions
FROM gold_scores
