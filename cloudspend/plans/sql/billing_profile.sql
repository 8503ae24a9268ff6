SELECT count(*) AS total_rows,
       count(DISTINCT billing_account_id) AS billing_accounts,
       count(DISTINCT project_id) AS projects,
       min(usage_date) AS earliest_date, max(usage_date) AS latest_date,
       round(sum(net_cost), 2) AS total_net_cost
FROM billing_fact
