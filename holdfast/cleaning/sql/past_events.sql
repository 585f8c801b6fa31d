SELECT * FROM user_activity_events WHERE event_date <= DATE '2024-03-31'
