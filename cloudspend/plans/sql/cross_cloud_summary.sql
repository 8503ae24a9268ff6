SELECT 'gcp' AS cloud, billing_account_id AS account,
       CAST(date_trunc('month', usage_date) AS DATE) AS month,
       sum(cost) AS cost, sum(net_cost) AS net_cost
FROM billing_summary_all_accounts
GROUP BY 1, 2, 3
UNION ALL
SELECT 'aws', line_item_usage_account_id,
       CAST(date_trunc('month', CAST(line_item_usage_start_date AS DATE)) AS DATE),
       sum(line_item_unblended_cost), coalesce(sum(line_item_net_unblended_cost), 0)
FROM cur_report
GROUP BY 1, 2, 3
