WITH r AS (SELECT *, coalesce(status_code BETWEEN 200 AND 299, false) AS ok FROM delivery_receipts),
c AS (
  SELECT (SELECT count(*) FROM alert_log WHERE NOT notification_sent) AS alerts_processed,
         (SELECT count(*) FROM r WHERE ok) AS emails_sent,
         (SELECT count(DISTINCT id) FROM (SELECT unnest(alert_log_ids) AS id FROM r WHERE ok)) AS alerts_marked_sent,
         (SELECT count(*) FROM r WHERE NOT ok) AS error_count
)
SELECT CASE WHEN error_count = 0 THEN 'ok' ELSE 'partial' END AS status, * FROM c
