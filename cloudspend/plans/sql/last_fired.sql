SELECT alert_id, max(fired_at) AS last_fired_at, count(*) AS firings FROM alert_log GROUP BY alert_id
