WITH monthly AS (
    SELECT line_item_product_code AS service,
           date_trunc('month', CAST(line_item_usage_start_date AS DATE)) AS month,
           round(sum(CAST(line_item_unblended_cost AS DECIMAL(38, 18))), 2)::DOUBLE AS cost
    FROM cur_report
    GROUP BY 1, 2
),
cur AS (SELECT service, cost FROM monthly WHERE month = DATE '2026-12-01'),
prior AS (SELECT service, cost FROM monthly WHERE month = DATE '2026-11-01')
SELECT coalesce(cur.service, prior.service) AS service,
       cur.cost AS current_cost,
       prior.cost AS prior_cost,
       cur.cost - prior.cost AS delta
FROM cur FULL OUTER JOIN prior ON cur.service IS NOT DISTINCT FROM prior.service
ORDER BY delta DESC NULLS LAST, service ASC NULLS LAST
