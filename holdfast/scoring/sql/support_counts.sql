SELECT account_id, open_critical_tickets, reopened_tickets_30d FROM support_signal
