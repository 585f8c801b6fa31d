SELECT account_id, mrr, 'R$ ' || replace(format('{:,}', trunc(mrr)::BIGINT), ',', '.') AS mrr_text FROM crm_accounts
