-- Each source's best Known match and that protein's EC numbers.
WITH nodes AS (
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
), ranked AS (SELECT *, row_number() OVER (PARTITION BY source ORDER BY weight DESC, target) AS r FROM edges),
ec AS (SELECT id, list_sort(list_distinct(list(e.ec_number))) AS ec_numbers
       FROM nodes JOIN protein_entries e ON e.entry = nodes.id
       WHERE nodes.status = 'Known' AND e.sequence <> '' AND e.interpro <> '' AND e.ec_number <> ''
       GROUP BY id)
SELECT source, target, weight, ec_numbers FROM ranked LEFT JOIN ec ON ec.id = ranked.target WHERE r = 1
