SELECT usage_date, service_category, sum(net_cost) AS net_cost
FROM billing_fact
WHERE usage_date BETWEEN DATE '2026-12-18' AND DATE '2026-12-31'
GROUP BY usage_date, service_category
