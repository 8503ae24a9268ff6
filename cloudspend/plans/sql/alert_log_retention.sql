SELECT * FROM alert_log WHERE fired_date >= DATE '2027-01-01' - INTERVAL 365 DAY
