-- Cost and resources of AWS lines whose team tag names no team of the project listing.
WITH tagged AS (
    SELECT *, element_at(resource_tags, 'user_team')[1] AS tag_value FROM cur_report
)
SELECT line_item_usage_account_id AS account, tag_value,
       sum(line_item_unblended_cost) AS cost,
       count(DISTINCT line_item_resource_id) AS resource_count
FROM tagged
WHERE tag_value IS NULL
   OR NOT EXISTS (SELECT 1 FROM project_listing p WHERE element_at(p.labels, 'team')[1] = tagged.tag_value)
GROUP BY ALL
