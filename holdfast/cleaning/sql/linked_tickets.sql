SELECT ticket_id, requester_email, account_id FROM support_tickets JOIN address_accounts ON address = requester_email
