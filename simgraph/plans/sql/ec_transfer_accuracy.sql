-- Held-out accuracy of EC transfer: annotated proteins sampled by '7:' || id are hidden, and each one's most voted
-- EC number among reference proteins above Jaccard 0.7 is compared with its own EC numbers.
WITH known AS (
  SELECT row_number() OVER () AS rid, entry AS id, ec_number,
         list_sort(list_distinct(list_filter(string_split(interpro, ';'), lambda x: x <> ''))) AS s,
         ('0x' || substr(md5('7:' || entry), 1, 8))::BIGINT < 0.1 * 4294967296 AS held
  FROM protein_entries
  WHERE entry <> '' AND sequence <> '' AND interpro <> '' AND ec_number <> ''
), toks AS (
  SELECT rid, held, unnest(s) AS tok FROM known
), cand AS (
  SELECT DISTINCT a.rid AS ra, b.rid AS rb FROM toks a JOIN toks b ON a.tok = b.tok WHERE a.held AND NOT b.held
), scored AS (
  SELECT a.id AS source, b.id AS target, len(list_intersect(a.s, b.s)) AS i,
         len(a.s) + len(b.s) - len(list_intersect(a.s, b.s)) AS u
  FROM cand JOIN known a ON a.rid = cand.ra JOIN known b ON b.rid = cand.rb
), links AS (
  SELECT DISTINCT source, target FROM scored WHERE i * 10 > 7 * u
), numbers AS (
  SELECT DISTINCT id, ec FROM (SELECT id, trim(unnest(string_split(ec_number, ';'))) AS ec FROM known) WHERE ec <> ''
), votes AS (
  SELECT l.source, n.ec, count(*) AS v FROM links l JOIN numbers n ON n.id = l.target GROUP BY l.source, n.ec
), best AS (
  SELECT source, ec FROM (SELECT *, row_number() OVER (PARTITION BY source ORDER BY v DESC, ec) AS r FROM votes)
  WHERE r = 1
), judged AS (
  SELECT b.source, EXISTS (SELECT 1 FROM numbers n WHERE n.id = b.source AND n.ec = b.ec) AS hit FROM best b
)
SELECT (SELECT count(DISTINCT id) FROM known WHERE held) AS held_out,
       (SELECT count(*) FROM judged) AS predicted,
       (SELECT count(*) FROM judged WHERE hit) AS correct,
       (SELECT CASE WHEN count(*) = 0 THEN NULL ELSE count(*) FILTER (WHERE hit)::DOUBLE / count(*) END FROM judged) AS accuracy
