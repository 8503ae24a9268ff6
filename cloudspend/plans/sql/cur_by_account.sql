SELECT line_item_usage_account_name,
       round(sum(CAST(line_item_unblended_cost AS DECIMAL(38, 18))), 2)::DOUBLE AS total_cost
FROM cur_report
WHERE line_item_usage_start_date >= TIMESTAMPTZ '2026-12-01 00:00:00+00'
  AND line_item_usage_start_date < TIMESTAMPTZ '2027-01-01 00:00:00+00'
GROUP BY 1
ORDER BY total_cost DESC, line_item_usage_account_name ASC NULLS LAST
