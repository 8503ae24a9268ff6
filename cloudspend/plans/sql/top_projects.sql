WITH g AS (
  SELECT project_id, team, service_category, sum(net_cost) AS net_cost
  FROM billing_fact
  GROUP BY project_id, team, service_category
)
SELECT CAST(row_number() OVER (ORDER BY net_cost DESC, project_id ASC NULLS FIRST, team ASC NULLS FIRST,
                                        service_category ASC NULLS FIRST) AS INTEGER) AS rank,
       project_id, team, service_category, net_cost
FROM g
ORDER BY rank
LIMIT 20
