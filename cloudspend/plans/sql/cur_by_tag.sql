SELECT resource_tags['user_team'] AS team,
       line_item_product_code AS service,
       round(sum(CAST(line_item_unblended_cost AS DECIMAL(38, 18))), 2)::DOUBLE AS total_cost
FROM cur_report
WHERE line_item_usage_start_date >= TIMESTAMPTZ '2026-12-01 00:00:00+00'
  AND line_item_usage_start_date < TIMESTAMPTZ '2027-01-01 00:00:00+00'
  AND map_contains(resource_tags, 'user_team')
GROUP BY 1, 2
ORDER BY total_cost DESC
