SELECT * EXCLUDE (sinal_contrato) FROM contract_signal
