SELECT billing_account_name, max(usage_date) AS latest_usage_date, max(export_time) AS latest_export,
       count(*) AS row_count
FROM ai_billing GROUP BY ALL
