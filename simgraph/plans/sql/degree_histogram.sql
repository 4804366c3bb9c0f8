-- Clustering vertex degrees in 50 equal-width bins.
WITH recs AS (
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
), vals AS (SELECT CAST(degree AS DECIMAL(18, 3)) AS x FROM degrees),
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
