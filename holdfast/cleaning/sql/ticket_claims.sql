SELECT ticket_id, org_id, account_id, accounts FROM support_tickets JOIN address_accounts ON address = requester_email
