-- Copies of equal export lines beyond the first, per account and usage date.
WITH lines AS (
    SELECT billing_account_id, usage_start_time::DATE AS usage_date, count(*) AS copies,
           cost + coalesce(list_sum(list_transform(credits, lambda c: c.amount)), 0) AS net_cost
    FROM billing_export
    GROUP BY billing_account_id, usage_start_time, export_time, project, service, sku, location, cost, credits, usage
)
SELECT billing_account_id, usage_date, sum(copies - 1)::BIGINT AS surplus_rows,
       sum((copies - 1) * net_cost) AS surplus_net_cost, sum(copies * net_cost) AS reported_net_cost
FROM lines
GROUP BY ALL
HAVING sum(copies - 1) > 0
