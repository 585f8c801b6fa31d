SELECT contract_id, end_date, strftime(end_date, '%d/%m/%Y') AS date_text, strftime(end_date, '%Y%m%d') AS date_stamp
FROM crm_contracts
