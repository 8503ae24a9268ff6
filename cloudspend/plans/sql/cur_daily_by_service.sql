SELECT CAST(line_item_usage_start_date AS DATE) AS usage_date,
       line_item_product_code AS service,
       round(sum(CAST(line_item_unblended_cost AS DECIMAL(38, 18))), 2)::DOUBLE AS daily_cost
FROM cur_report
WHERE line_item_usage_start_date >= TIMESTAMPTZ '2026-12-01 00:00:00+00'
  AND line_item_usage_start_date < TIMESTAMPTZ '2027-01-01 00:00:00+00'
GROUP BY 1, 2
ORDER BY usage_date, daily_cost DESC, service ASC NULLS LAST
