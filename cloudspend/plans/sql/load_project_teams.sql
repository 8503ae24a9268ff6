SELECT projectId AS project_id, map_extract_value(labels, 'team') AS team,
       TIMESTAMPTZ '2027-01-01 09:30:00+00' AS refreshed_at
FROM project_listing
WHERE coalesce(map_contains(labels, 'team'), false)
