WITH ok AS (
  SELECT DISTINCT unnest(alert_log_ids) AS alert_log_id
  FROM delivery_receipts WHERE status_code BETWEEN 200 AND 299
)
SELECT l.* REPLACE (l.notification_sent OR ok.alert_log_id IS NOT NULL AS notification_sent)
FROM alert_log l LEFT JOIN ok ON l.alert_log_id = ok.alert_log_id
