SELECT map_extract_value(labels, 'team') AS team, projectId AS project_id
FROM project_listing
WHERE coalesce(map_contains(labels, 'team'), false)
ORDER BY team COLLATE "C", project_id COLLATE "C"
