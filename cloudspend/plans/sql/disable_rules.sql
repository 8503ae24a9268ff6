SELECT * REPLACE (CASE WHEN alert_type IS NULL OR alert_type NOT IN ('fixed', 'stddev', 'percent')
                       THEN false ELSE enabled END AS enabled)
FROM alert_rules
