-- Last week's AWS spend per account against the mean and deviation of the weeks before.
WITH weeks AS (
    SELECT line_item_usage_account_id AS account,
           date_diff('day', line_item_usage_start_date::DATE, DATE '2026-12-31') // 7 AS week,
           sum(line_item_unblended_cost) AS cost
    FROM cur_report
    WHERE line_item_usage_start_date::DATE BETWEEN DATE '2026-11-01' AND DATE '2026-12-31'
    GROUP BY ALL
), history AS (
    SELECT account, avg(cost) AS mean, stddev_pop(cost) AS deviation, count(*) AS points
    FROM weeks WHERE week > 0 GROUP BY account
)
SELECT w.account AS line_item_usage_account_id, w.cost AS current_cost, mean AS weekly_mean, deviation AS weekly_stddev,
       coalesce(points, 0) AS num_weekly_datapoints, mean + 2 * deviation AS threshold_value,
       coalesce(points >= 4 AND w.cost > mean + 2 * deviation, false) AS anomalous
FROM weeks w LEFT JOIN history h ON w.account IS NOT DISTINCT FROM h.account
WHERE w.week = 0
