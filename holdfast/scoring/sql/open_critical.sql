SELECT * FROM silver_tickets WHERE priority IN ('Critical', 'High') AND status IN ('Open', 'In Progress')
