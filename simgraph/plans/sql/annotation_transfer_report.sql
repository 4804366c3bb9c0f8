-- Most voted EC number of each unannotated protein's similar annotated proteins, with calibrated confidence.
WITH nodes AS (
  SELECT row_number() OVER () AS rid, entry AS id, ec_number,
         list_sort(list_distinct(list_filter(string_split(interpro, ';'), lambda x: x <> ''))) AS s
  FROM protein_entries
  WHERE entry <> '' AND sequence <> '' AND interpro <> ''
), annotated AS (
  SELECT DISTINCT id FROM nodes WHERE ec_number <> ''
), numbers AS (
  SELECT DISTINCT id, ec FROM (SELECT id, trim(unnest(string_split(ec_number, ';'))) AS ec FROM nodes) WHERE ec <> ''
), toks AS (
  SELECT rid, id, unnest(s) AS tok FROM nodes
), cand AS (
  SELECT DISTINCT a.rid AS ra, b.rid AS rb FROM toks a JOIN toks b ON a.tok = b.tok
  WHERE a.id <> b.id AND b.id IN (SELECT id FROM annotated)
), alike AS (
  SELECT DISTINCT a.id AS source, b.id AS target
  FROM cand JOIN nodes a ON a.rid = cand.ra JOIN nodes b ON b.rid = cand.rb
  WHERE len(list_intersect(a.s, b.s)) * 10 > 7 * (len(a.s) + len(b.s) - len(list_intersect(a.s, b.s)))
), votes AS (
  SELECT source AS id, ec, count(*) AS votes FROM alike JOIN numbers ON numbers.id = target GROUP BY source, ec
), best AS (
  SELECT id, ec, votes, votes / sum(votes) OVER (PARTITION BY id) AS share
  FROM votes QUALIFY row_number() OVER (PARTITION BY id ORDER BY votes DESC, ec) = 1
), banded AS (
  SELECT *, CASE WHEN share < 0.5 THEN 0 WHEN share < 1 THEN 1 ELSE 2 END AS band FROM best
), bands AS (
  SELECT band, avg(CASE WHEN n.id IS NULL THEN 0.0 ELSE 1.0 END) AS accuracy
  FROM banded b LEFT JOIN numbers n ON n.id = b.id AND n.ec = b.ec
  WHERE b.id IN (SELECT id FROM numbers) GROUP BY band
)
SELECT u.id, ec AS ec_number, coalesce(votes, 0) AS votes, share::DOUBLE AS vote_share, accuracy,
       CASE WHEN votes IS NULL THEN 'none' WHEN accuracy >= 0.9 THEN 'high' WHEN accuracy >= 0.5 THEN 'medium' ELSE 'low' END AS confidence
FROM (SELECT DISTINCT id FROM nodes WHERE id NOT IN (SELECT id FROM annotated)) u
LEFT JOIN banded ON banded.id = u.id LEFT JOIN bands USING (band)
