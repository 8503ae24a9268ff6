-- Ids per recipient sorted by id (the job's newest-first order is checked separately).
WITH p AS (
  SELECT alert_log_id, fired_at, trim(unnest(string_split(notify_emails, ','))) AS recipient
  FROM alert_log WHERE NOT notification_sent
)
SELECT recipient, list_sort(list(alert_log_id)) AS alert_log_ids, count(*) AS alert_count
FROM p WHERE recipient <> '' GROUP BY recipient
