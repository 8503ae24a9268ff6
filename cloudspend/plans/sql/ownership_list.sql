SELECT project_type, project_id, user_email
FROM project_ownership
ORDER BY project_type, project_id
