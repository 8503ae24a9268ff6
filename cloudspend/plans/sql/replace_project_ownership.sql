WITH d AS (SELECT DISTINCT project_id, project_type, user_email FROM project_ownership)
SELECT * FROM d
WHERE project_id IN (SELECT project_id FROM d GROUP BY project_id HAVING count(*) = 1)
