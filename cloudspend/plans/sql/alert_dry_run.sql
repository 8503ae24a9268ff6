-- Every enabled rule with current-window rows at 2027-01-01 09:30 UTC (E = 2026-12-31).
WITH f AS (
  SELECT * FROM billing_fact
  WHERE usage_date BETWEEN DATE '2026-12-31' - INTERVAL 60 DAY AND DATE '2026-12-31'
),
r AS (SELECT * FROM alert_rules WHERE enabled),
m AS (
  SELECT r.alert_id, r.rolling_window_days AS n, date_diff('day', f.usage_date, DATE '2026-12-31') AS age,
         CAST(f.net_cost AS DECIMAL(38, 18)) AS net_cost
  FROM r JOIN f
    ON (r.scope_billing_account_id IS NULL OR r.scope_billing_account_id = f.billing_account_id)
   AND (r.scope_project_id IS NULL OR r.scope_project_id = f.project_id)
   AND (r.scope_project_category IS NULL OR r.scope_project_category = f.project_category)
   AND (r.scope_team IS NULL OR r.scope_team = f.team)
   AND (r.scope_service_category IS NULL OR r.scope_service_category = f.service_category)
),
cur AS (SELECT alert_id, CAST(sum(net_cost) AS DOUBLE) AS current_cost FROM m WHERE age < n GROUP BY alert_id),
buckets AS (
  SELECT alert_id, age // n AS bucket, CAST(sum(net_cost) AS DOUBLE) AS total
  FROM m WHERE age // n >= 1 GROUP BY alert_id, bucket
),
stats AS (
  SELECT alert_id, avg(total) AS mean, stddev_pop(total) AS sd, count(*) AS points
  FROM buckets GROUP BY alert_id
),
last AS (SELECT alert_id, max(fired_at) AS last_fired_at FROM alert_log GROUP BY alert_id),
ev AS (
  SELECT r.alert_id, r.alert_type, c.current_cost, r.cooldown_days, r.min_weekly_datapoints,
         CASE WHEN r.alert_type IN ('stddev', 'percent') THEN s.mean END AS weekly_mean,
         CASE WHEN r.alert_type IN ('stddev', 'percent') THEN s.sd END AS weekly_stddev,
         CASE WHEN r.alert_type IN ('stddev', 'percent') THEN s.points END AS num_weekly_datapoints,
         CASE r.alert_type
           WHEN 'fixed' THEN r.threshold_amount
           WHEN 'stddev' THEN s.mean + r.stddev_multiplier * s.sd
           WHEN 'percent' THEN s.mean * (r.pct_of_average / 100.0) END AS threshold_value,
         coalesce(floor(epoch(TIMESTAMPTZ '2027-01-01 09:30:00+00' - l.last_fired_at) / 86400)
                  < r.cooldown_days, false) AS in_cooldown
  FROM r JOIN cur c ON r.alert_id = c.alert_id
  LEFT JOIN stats s ON r.alert_id = s.alert_id
  LEFT JOIN last l ON r.alert_id = l.alert_id
)
SELECT alert_id, alert_type, current_cost, threshold_value, weekly_mean, weekly_stddev,
       CAST(num_weekly_datapoints AS BIGINT) AS num_weekly_datapoints, in_cooldown,
       coalesce(current_cost > threshold_value
                AND (alert_type = 'fixed' OR num_weekly_datapoints >= min_weekly_datapoints)
                AND NOT in_cooldown, false) AS fires
FROM ev
