-- Connected families of the Unknown to Known graph, with their annotated share and most common EC number.
WITH RECURSIVE nodes AS (
  SELECT row_number() OVER () AS rid, entry AS id, coalesce(protein_names, '') AS name, coalesce(gene_names, '') AS gene,
         coalesce(organism, '') AS organism,
         list_filter(string_split(interpro, ';'), lambda x: x <> '') AS domains,
         list_sort(list_distinct(list_filter(string_split(interpro, ';'), lambda x: x <> ''))) AS s,
         CASE WHEN ec_number <> '' THEN 'Known' ELSE 'Unknown' END AS status
  FROM protein_entries
  WHERE entry <> '' AND sequence <> '' AND interpro <> ''
), toks AS (
  SELECT rid, status, unnest(s) AS tok FROM nodes
), cand AS (
  SELECT DISTINCT a.rid AS ra, b.rid AS rb FROM toks a JOIN toks b ON a.tok = b.tok
  WHERE a.status = 'Unknown' AND b.status = 'Known'
), scored AS (
  SELECT a.id AS source, b.id AS target, len(list_intersect(a.s, b.s)) AS i,
         len(a.s) + len(b.s) - len(list_intersect(a.s, b.s)) AS u
  FROM cand JOIN nodes a ON a.rid = cand.ra JOIN nodes b ON b.rid = cand.rb
), edges AS (
  SELECT source, target, i::DOUBLE / u AS weight FROM scored WHERE i * 10 > 7 * u
), vertices AS (
  SELECT DISTINCT id FROM nodes
), undirected AS (
  SELECT source AS a, target AS b FROM edges UNION SELECT target, source FROM edges
), reach(v, w) AS (
  SELECT id, id FROM vertices
  UNION
  SELECT reach.v, undirected.b FROM reach JOIN undirected ON undirected.a = reach.w
), components AS (
  SELECT v AS id, min(w) AS component FROM reach GROUP BY v
), annotated AS (
  SELECT DISTINCT id FROM nodes WHERE status = 'Known'
), members AS (
  SELECT c.component, count(*) AS proteins, count(a.id) AS annotated
  FROM components c LEFT JOIN annotated a ON a.id = c.id GROUP BY c.component
), edge_counts AS (
  SELECT c.component, count(*) AS edges FROM edges JOIN components c ON c.id = edges.source GROUP BY c.component
), numbers AS (
  SELECT DISTINCT id, ec FROM (
    SELECT entry AS id, trim(unnest(string_split(ec_number, ';'))) AS ec FROM protein_entries
    WHERE entry <> '' AND sequence <> '' AND interpro <> '' AND ec_number <> ''
  ) WHERE ec <> ''
), ec_counts AS (
  SELECT c.component, n.ec, count(*) AS n FROM numbers n JOIN components c ON c.id = n.id GROUP BY c.component, n.ec
), top AS (
  SELECT component, ec, n FROM (
    SELECT *, row_number() OVER (PARTITION BY component ORDER BY n DESC, ec) AS r FROM ec_counts
  ) WHERE r = 1
)
SELECT m.component, m.proteins, m.annotated, coalesce(e.edges, 0) AS edges, t.ec AS top_ec, t.n AS top_ec_proteins
FROM members m LEFT JOIN edge_counts e ON e.component = m.component LEFT JOIN top t ON t.component = m.component
WHERE m.proteins >= 2
