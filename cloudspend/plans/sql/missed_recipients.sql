-- Recipients of sent alerts without a successful receipt of their own.
WITH wanted AS (
    SELECT DISTINCT alert_log_id, trim(part) AS recipient, alert_id, fired_at
    FROM (SELECT *, unnest(string_split(notify_emails, ',')) AS part FROM alert_log WHERE notification_sent)
    WHERE trim(part) <> ''
), tried AS (
    SELECT recipient, status_code, unnest(list_distinct(alert_log_ids)) AS alert_log_id FROM delivery_receipts
)
SELECT w.alert_log_id, w.recipient, w.alert_id, w.fired_at, count(t.recipient) AS attempts
FROM wanted w LEFT JOIN tried t ON t.alert_log_id = w.alert_log_id AND t.recipient = w.recipient
GROUP BY ALL
HAVING count(*) FILTER (t.status_code BETWEEN 200 AND 299) = 0
