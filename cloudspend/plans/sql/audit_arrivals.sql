SELECT count(*) AS entries, min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM audit_log
WHERE resource.labels.project_id = 'inference-shared-01'
  AND contains(protopayload_auditlog.resourceName, 'anthropic')
