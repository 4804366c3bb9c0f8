-- Unknown to Known edge weights in 50 equal-width bins.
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
), vals AS (SELECT weight AS x FROM edges),
b AS (
  SELECT min(x) AS lo0, max(x) AS hi0 FROM vals
), bounds AS (
  SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo, CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi
  FROM b WHERE lo0 IS NOT NULL
), binned AS (
  SELECT CAST(least(floor((x - lo) * 50 / (hi - lo)), 49) AS INTEGER) AS bin FROM vals, bounds
), counts AS (SELECT bin, count(*) AS c FROM binned GROUP BY bin)
SELECT CAST(r.bin AS INTEGER) AS bin, CAST(lo AS DOUBLE) + r.bin * (CAST(hi AS DOUBLE) - CAST(lo AS DOUBLE)) / 50 AS lower,
       CAST(lo AS DOUBLE) + (r.bin + 1) * (CAST(hi AS DOUBLE) - CAST(lo AS DOUBLE)) / 50 AS upper,
       coalesce(c, 0) AS count
FROM bounds, (SELECT range AS bin FROM range(50)) r LEFT JOIN counts ON counts.bin = r.bin
