SELECT usage_date, project_category, sum(net_cost) AS net_cost
FROM billing_fact
GROUP BY usage_date, project_category
