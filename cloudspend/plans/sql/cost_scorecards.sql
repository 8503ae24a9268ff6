SELECT sum(net_cost) AS total_cost,
       count(DISTINCT billing_account_name) AS accounts,
       count(DISTINCT project_id) AS projects,
       CAST(max(usage_date) - min(usage_date) + 1 AS BIGINT) AS date_range_days,
       sum(net_cost) / (max(usage_date) - min(usage_date) + 1) AS daily_average
FROM billing_fact
