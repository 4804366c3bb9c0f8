-- Jaccard similarity of the node domain sets at both ends of each exported link.
WITH nodes AS (
  SELECT id,
         CASE WHEN domains IS NULL THEN []::VARCHAR[] ELSE list_filter(string_split(domains, '|'), lambda x: x <> '') END AS l
  FROM node_rows
), pairs AS (
  SELECT k.source, k.target, list_distinct(a.l) AS sa, list_distinct(b.l) AS sb,
         CAST(len(a.l) AS INTEGER) AS size_source, CAST(len(b.l) AS INTEGER) AS size_target
  FROM link_rows k JOIN nodes a ON a.id = k.source JOIN nodes b ON b.id = k.target
), scored AS (
  SELECT *, CAST(len(list_intersect(sa, sb)) AS INTEGER) AS intersection_size,
         CAST(len(sa) + len(sb) - len(list_intersect(sa, sb)) AS INTEGER) AS union_size
  FROM pairs
)
SELECT source, target, intersection_size, union_size, CASE WHEN union_size = 0 THEN 0.0 ELSE intersection_size::DOUBLE / union_size END AS jaccard FROM scored
