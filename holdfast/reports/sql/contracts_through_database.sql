SELECT * FROM crm_contracts
