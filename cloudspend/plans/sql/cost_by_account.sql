SELECT billing_account_name, sum(net_cost) AS net_cost
FROM billing_fact
GROUP BY billing_account_name
ORDER BY net_cost DESC
