SELECT * FROM crm_contracts WHERE start_date < end_date
