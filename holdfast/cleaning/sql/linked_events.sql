SELECT event_id, admin_email, account_id FROM user_activity_events JOIN address_accounts ON address = admin_email
