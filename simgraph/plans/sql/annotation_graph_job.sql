-- Unknown to Known edges above Jaccard 0.7 over parsed export lines, the five best per source.
WITH l AS (
  SELECT path, line_no, regexp_replace(line, '\r$', '') AS t FROM tsv_lines
), h AS (
  SELECT path, t AS header FROM l WHERE line_no = 1
), scanned AS (
  SELECT l.path, l.line_no, string_split(l.t, chr(9)) AS fields
  FROM l LEFT JOIN h ON h.path = l.path
  WHERE h.header IS NULL OR l.t <> h.header
), parsed AS (
  SELECT path, line_no, fields[1] AS entry, fields[2] AS entry_name, fields[3] AS protein_names, fields[4] AS gene_names,
         fields[5] AS organism, fields[6] AS sequence,
         CASE WHEN len(fields) >= 7 THEN fields[7] END AS ec_number,
         CASE WHEN len(fields) >= 8 THEN fields[8] END AS interpro
  FROM scanned WHERE len(fields) >= 6
), nodes AS (
  SELECT row_number() OVER () AS rid, entry AS id,
         list_sort(list_distinct(list_filter(string_split(interpro, ';'), lambda x: x <> ''))) AS s,
         CASE WHEN ec_number <> '' THEN 'Known' ELSE 'Unknown' END AS status
  FROM parsed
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
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY source ORDER BY weight DESC, target) AS r FROM edges
)
SELECT source, target, weight FROM ranked WHERE r <= 5
