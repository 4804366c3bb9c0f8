-- Unknown to Known edges above 0.7 whose two nodes share one of 100 hash buckets.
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
), bucketed AS (
  SELECT *, CAST(('0x' || substr(md5('42:' || array_to_string(list_sort(domains), ';')), 1, 8))::BIGINT % 100 AS INTEGER) AS bucket
  FROM nodes
), scored AS (
  SELECT a.id AS source, b.id AS target, len(list_intersect(a.s, b.s)) AS i,
         len(a.s) + len(b.s) - len(list_intersect(a.s, b.s)) AS u
  FROM cand JOIN bucketed a ON a.rid = cand.ra JOIN bucketed b ON b.rid = cand.rb
  WHERE a.bucket = b.bucket
)
SELECT source, target, i::DOUBLE / u AS weight FROM scored WHERE i * 10 > 7 * u
