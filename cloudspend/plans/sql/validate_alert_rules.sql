SELECT DISTINCT alert_id, 'duplicate_id' AS problem FROM alert_rules
WHERE alert_id IN (SELECT alert_id FROM alert_rules GROUP BY alert_id HAVING count(*) > 1)
UNION
SELECT alert_id, 'unknown_type' FROM alert_rules
WHERE alert_type IS NULL OR alert_type NOT IN ('fixed', 'stddev', 'percent')
UNION
SELECT alert_id, 'missing_parameter' FROM alert_rules
WHERE (alert_type = 'fixed' AND threshold_amount IS NULL)
   OR (alert_type = 'stddev' AND stddev_multiplier IS NULL)
   OR (alert_type = 'percent' AND pct_of_average IS NULL)
