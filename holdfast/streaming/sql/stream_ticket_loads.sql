SELECT * FROM load_tickets
