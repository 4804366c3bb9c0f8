-- Clustering edges counted per unordered pair of the organisms of their two record rows.
WITH recs AS (
  SELECT row_number() OVER () AS rid, entry AS id, coalesce(organism, '') AS organism,
         list_sort(list_distinct(list_filter(string_split(interpro, ';'), lambda x: x <> ''))) AS s
  FROM protein_entries
  WHERE entry IS NOT NULL AND interpro IS NOT NULL
), toks AS (
  SELECT rid, id, unnest(s) AS tok FROM recs
), cand AS (
  SELECT DISTINCT a.rid AS ra, b.rid AS rb FROM toks a JOIN toks b ON a.tok = b.tok WHERE a.id < b.id
), scored AS (
  SELECT a.organism AS oa, b.organism AS ob, len(list_intersect(a.s, b.s)) AS i,
         len(a.s) + len(b.s) - len(list_intersect(a.s, b.s)) AS u
  FROM cand JOIN recs a ON a.rid = cand.ra JOIN recs b ON b.rid = cand.rb
)
SELECT least(oa, ob) AS organism_1, greatest(oa, ob) AS organism_2, count(*) AS edges
FROM scored WHERE i >= 2 AND i * 5 >= u
GROUP BY least(oa, ob), greatest(oa, ob)
