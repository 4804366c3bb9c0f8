-- PageRank of the clustering graph: ten rounds from 1.0, directed, scaled to sum to the vertex count.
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
), links AS (SELECT src, dst FROM edges), outdeg AS (SELECT src, count(*) AS n FROM links GROUP BY src), r0 AS (SELECT id, 1.0::DOUBLE AS r FROM vertices), r1 AS (
  SELECT v.id, 0.15 + 0.85 * coalesce(s.x, 0.0) AS r FROM vertices v LEFT JOIN (
    SELECT l.dst AS id, sum(p.r / o.n) AS x FROM links l JOIN r0 p ON p.id = l.src JOIN outdeg o ON o.src = l.src GROUP BY l.dst
  ) s ON s.id = v.id
), r2 AS (
  SELECT v.id, 0.15 + 0.85 * coalesce(s.x, 0.0) AS r FROM vertices v LEFT JOIN (
    SELECT l.dst AS id, sum(p.r / o.n) AS x FROM links l JOIN r1 p ON p.id = l.src JOIN outdeg o ON o.src = l.src GROUP BY l.dst
  ) s ON s.id = v.id
), r3 AS (
  SELECT v.id, 0.15 + 0.85 * coalesce(s.x, 0.0) AS r FROM vertices v LEFT JOIN (
    SELECT l.dst AS id, sum(p.r / o.n) AS x FROM links l JOIN r2 p ON p.id = l.src JOIN outdeg o ON o.src = l.src GROUP BY l.dst
  ) s ON s.id = v.id
), r4 AS (
  SELECT v.id, 0.15 + 0.85 * coalesce(s.x, 0.0) AS r FROM vertices v LEFT JOIN (
    SELECT l.dst AS id, sum(p.r / o.n) AS x FROM links l JOIN r3 p ON p.id = l.src JOIN outdeg o ON o.src = l.src GROUP BY l.dst
  ) s ON s.id = v.id
), r5 AS (
  SELECT v.id, 0.15 + 0.85 * coalesce(s.x, 0.0) AS r FROM vertices v LEFT JOIN (
    SELECT l.dst AS id, sum(p.r / o.n) AS x FROM links l JOIN r4 p ON p.id = l.src JOIN outdeg o ON o.src = l.src GROUP BY l.dst
  ) s ON s.id = v.id
), r6 AS (
  SELECT v.id, 0.15 + 0.85 * coalesce(s.x, 0.0) AS r FROM vertices v LEFT JOIN (
    SELECT l.dst AS id, sum(p.r / o.n) AS x FROM links l JOIN r5 p ON p.id = l.src JOIN outdeg o ON o.src = l.src GROUP BY l.dst
  ) s ON s.id = v.id
), r7 AS (
  SELECT v.id, 0.15 + 0.85 * coalesce(s.x, 0.0) AS r FROM vertices v LEFT JOIN (
    SELECT l.dst AS id, sum(p.r / o.n) AS x FROM links l JOIN r6 p ON p.id = l.src JOIN outdeg o ON o.src = l.src GROUP BY l.dst
  ) s ON s.id = v.id
), r8 AS (
  SELECT v.id, 0.15 + 0.85 * coalesce(s.x, 0.0) AS r FROM vertices v LEFT JOIN (
    SELECT l.dst AS id, sum(p.r / o.n) AS x FROM links l JOIN r7 p ON p.id = l.src JOIN outdeg o ON o.src = l.src GROUP BY l.dst
  ) s ON s.id = v.id
), r9 AS (
  SELECT v.id, 0.15 + 0.85 * coalesce(s.x, 0.0) AS r FROM vertices v LEFT JOIN (
    SELECT l.dst AS id, sum(p.r / o.n) AS x FROM links l JOIN r8 p ON p.id = l.src JOIN outdeg o ON o.src = l.src GROUP BY l.dst
  ) s ON s.id = v.id
), r10 AS (
  SELECT v.id, 0.15 + 0.85 * coalesce(s.x, 0.0) AS r FROM vertices v LEFT JOIN (
    SELECT l.dst AS id, sum(p.r / o.n) AS x FROM links l JOIN r9 p ON p.id = l.src JOIN outdeg o ON o.src = l.src GROUP BY l.dst
  ) s ON s.id = v.id
), ranks AS (SELECT id, r * (SELECT count(*) FROM r10) / (SELECT sum(r) FROM r10) AS pagerank FROM r10)
SELECT id, pagerank FROM ranks
