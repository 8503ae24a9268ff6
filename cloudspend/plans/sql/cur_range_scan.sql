SELECT *
FROM cur_report
WHERE line_item_usage_start_date >= TIMESTAMPTZ '2026-09-01 00:00:00+00'
  AND line_item_usage_start_date < TIMESTAMPTZ '2026-11-01 00:00:00+00'
