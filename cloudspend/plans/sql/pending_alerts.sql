SELECT * FROM alert_log WHERE NOT notification_sent ORDER BY fired_at DESC
