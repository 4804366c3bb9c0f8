-- Core number of every vertex of the clustering graph: 40 rounds of the largest k with k neighbours of at least k.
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
), near AS (
  SELECT src AS id, dst AS other FROM edges UNION SELECT dst, src FROM edges
), rounds(round, id, core) AS (
  SELECT 0, id, count(*) FROM near GROUP BY id
  UNION ALL
  SELECT round + 1, id, max(least(core, place))
  FROM (
    SELECT r.round, n.id, r.core, row_number() OVER (PARTITION BY n.id ORDER BY r.core DESC) AS place
    FROM rounds r JOIN near n ON n.other = r.id WHERE r.round < 40
  ) GROUP BY round, id
)
SELECT v.id, coalesce(r.core, 0) AS core FROM vertices v LEFT JOIN rounds r ON r.id = v.id AND r.round = 40
