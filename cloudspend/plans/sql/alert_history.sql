SELECT alert_log_id, fired_at, rolling_7d_cost, threshold_value, notification_sent
FROM alert_log WHERE alert_id = 'rule-002' ORDER BY fired_at DESC
