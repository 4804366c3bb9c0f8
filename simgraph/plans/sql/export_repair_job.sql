-- One link per pair of different exported nodes, weighted by the domains of each id's smallest row.
WITH nodes AS (
  SELECT id, list_distinct(list_filter(string_split(coalesce(domains, ''), '|'), lambda x: x <> '')) AS s
  FROM node_rows WHERE id <> ''
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY name NULLS FIRST, gene NULLS FIRST, organism NULLS FIRST,
                                                      domains NULLS FIRST, status NULLS FIRST) = 1
), links AS (
  SELECT DISTINCT source, target FROM link_rows WHERE source <> target
)
SELECT source, target,
       coalesce(len(list_intersect(a.s, b.s))::DOUBLE / nullif(len(a.s) + len(b.s) - len(list_intersect(a.s, b.s)), 0), 0.0) AS weight
FROM links JOIN nodes a ON a.id = source JOIN nodes b ON b.id = target
