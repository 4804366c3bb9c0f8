-- Vertices within two hops of the ten highest-degree clustering vertices, direction ignored.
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
), seeds AS (
  SELECT id FROM degrees ORDER BY degree DESC, id LIMIT 10
), und AS (
  SELECT src AS a, dst AS b FROM edges UNION SELECT dst, src FROM edges
), h0 AS (
  SELECT id AS seed, id FROM seeds WHERE id IN (SELECT id FROM vertices)
), h1 AS (
  SELECT DISTINCT h0.seed, und.b AS id FROM h0 JOIN und ON und.a = h0.id
  WHERE und.b NOT IN (SELECT id FROM h0 x WHERE x.seed = h0.seed)
), h2 AS (
  SELECT DISTINCT h1.seed, und.b AS id FROM h1 JOIN und ON und.a = h1.id
  EXCEPT SELECT seed, id FROM h0
  EXCEPT SELECT seed, id FROM h1
)
SELECT seed, id, CAST(0 AS INTEGER) AS hops FROM h0
UNION ALL SELECT seed, id, CAST(1 AS INTEGER) FROM h1
UNION ALL SELECT seed, id, CAST(2 AS INTEGER) FROM h2
