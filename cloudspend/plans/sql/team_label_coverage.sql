SELECT project_id, team, min(usage_date) AS first_date, max(usage_date) AS last_date, count(*) AS row_count
FROM billing_fact
WHERE project_id IS NOT NULL
GROUP BY project_id, team
