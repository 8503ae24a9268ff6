-- The log rows of the 2027-01-01 09:30 UTC run (alert_log_id left out: it is a hash).
SELECT r.alert_id, r.alert_name, r.alert_type, TIMESTAMPTZ '2027-01-01 09:30:00+00' AS fired_at,
       concat_ws(', ', 'billing_account=' || r.scope_billing_account_id, 'project=' || r.scope_project_id,
                 'category=' || r.scope_project_category, 'team=' || r.scope_team,
                 'service=' || r.scope_service_category) AS scope_description,
       d.current_cost AS rolling_7d_cost, d.threshold_value, d.weekly_mean, d.weekly_stddev,
       d.num_weekly_datapoints, r.notify_emails, false AS notification_sent, DATE '2027-01-01' AS fired_date
FROM {{alert_dry_run}} d JOIN alert_rules r ON d.alert_id = r.alert_id
WHERE d.fires AND r.enabled
