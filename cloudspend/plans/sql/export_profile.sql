SELECT billing_account_id, count(*) AS row_count,
       min(usage_start_time) AS earliest_usage, max(usage_start_time) AS latest_usage,
       max(export_time) AS latest_export
FROM billing_export GROUP BY billing_account_id
