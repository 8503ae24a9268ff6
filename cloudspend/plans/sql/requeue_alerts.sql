SELECT * REPLACE (CASE WHEN fired_date >= DATE '2026-12-25' THEN false ELSE notification_sent END
                  AS notification_sent)
FROM alert_log
