-- Vertices and edge rows of each connected component.
WITH RECURSIVE recs AS (
  SELECT row_number() OVER () AS rid, entry AS id,
         list_sort(list_distinct(list_filter(string_split(interpro, ';'), lambda x: x <> ''))) AS s
  FROM protein_entries
  WHERE entry IS NOT NULL AND interpro IS NOT NULL
), toks AS (
  SELECT rid, id, unnest(s) AS tok FROM recs
), cand AS (
  SELECT DISTINCT a.rid AS ra, b.rid AS rb FROM toks a JOIN toks b ON a.tok = b.tok WHERE a.id < b.id
), scored AS (
  SELECT a.id AS src, b.id AS dst, len(list_intersect(a.s, b.s)) AS i,
         len(a.s) + len(b.s) - len(list_intersect(a.s, b.s)) AS u
  FROM cand JOIN recs a ON a.rid = cand.ra JOIN recs b ON b.rid = cand.rb
), edges AS (
  SELECT src, dst, i::DOUBLE / u AS weight FROM scored WHERE i >= 2 AND i * 5 >= u
), vertices AS (
  SELECT DISTINCT id FROM recs
), degrees AS (
  SELECT id, count(*) AS degree FROM (SELECT src AS id FROM edges UNION ALL SELECT dst FROM edges) GROUP BY id
), undirected AS (
  SELECT src AS a, dst AS b FROM edges UNION SELECT dst, src FROM edges
), reach(v, w) AS (
  SELECT id, id FROM vertices
  UNION
  SELECT reach.v, undirected.b FROM reach JOIN undirected ON undirected.a = reach.w
), components AS (
  SELECT v AS id, min(w) AS component FROM reach GROUP BY v
)
SELECT c.component, count(*) AS vertices, coalesce(any_value(e.n), 0) AS edges
FROM components c LEFT JOIN (SELECT component, count(*) AS n FROM edges JOIN components ON components.id = edges.src GROUP BY component) e
  ON e.component = c.component
GROUP BY c.component
