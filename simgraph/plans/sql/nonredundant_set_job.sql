-- Greedy representatives of the curated records, longest sequence first, one record at a time.
WITH RECURSIVE ranked AS (
  SELECT coalesce(entry, '') AS e, *,
         row_number() OVER (PARTITION BY coalesce(entry, '')
                            ORDER BY entry_name NULLS FIRST, protein_names NULLS FIRST, gene_names NULLS FIRST,
                                     organism NULLS FIRST, sequence NULLS FIRST, ec_number NULLS FIRST,
                                     interpro NULLS FIRST) AS rn
  FROM protein_entries
  WHERE sequence <> '' AND interpro <> ''
), valid AS (
  SELECT *, list_sort(list_distinct(list_filter(string_split(interpro, ';'),
                                                lambda x: regexp_full_match(x, 'IPR[0-9]+')))) AS domains
  FROM ranked
  WHERE rn = 1 AND regexp_full_match(sequence, '[ACDEFGHIKLMNPQRSTVWY]*')
), curated AS (
  SELECT e AS entry, entry_name, protein_names, gene_names, organism, sequence, ec_number, interpro, domains,
         CASE WHEN ec_number <> '' THEN 'Known' ELSE 'Unknown' END AS status
  FROM valid
  WHERE len(domains) > 0 AND length(sequence) BETWEEN 1 AND 10000
), toks AS (
  SELECT entry, unnest(domains) AS tok FROM curated
), cand AS (
  SELECT DISTINCT a.entry AS src, b.entry AS dst FROM toks a JOIN toks b ON a.tok = b.tok WHERE a.entry <> b.entry
), scored AS (
  SELECT cand.src, cand.dst, len(list_intersect(a.domains, b.domains)) AS i,
         len(a.domains) + len(b.domains) - len(list_intersect(a.domains, b.domains)) AS u,
         abs(len(a.domains) - len(b.domains)) AS apart
  FROM cand JOIN curated a ON a.entry = cand.src JOIN curated b ON b.entry = cand.dst
), placed AS (
  SELECT entry, row_number() OVER (ORDER BY length(sequence) DESC, entry) AS pos FROM curated
), before AS (
  SELECT a.pos, b.pos AS other, i::DOUBLE / u AS weight
  FROM scored JOIN placed a ON a.entry = src JOIN placed b ON b.entry = dst
  WHERE i * 2 > u AND apart <= 5 AND b.pos < a.pos
), lists AS (
  SELECT p.pos, coalesce(list(other) FILTER (other IS NOT NULL), []) AS others
  FROM placed p LEFT JOIN before USING (pos) GROUP BY p.pos
), taken(pos, reps) AS (
  SELECT 0::BIGINT, []::BIGINT[]
  UNION ALL
  SELECT l.pos, CASE WHEN list_has_any(reps, others) THEN reps ELSE list_append(reps, l.pos) END
  FROM taken JOIN lists l ON l.pos = taken.pos + 1
), reps AS (
  SELECT unnest(reps) AS pos FROM taken WHERE pos = (SELECT max(pos) FROM taken)
), choice AS (
  SELECT pos, pos AS other, 1.0::DOUBLE AS weight FROM reps
  UNION ALL
  SELECT pos, other, weight FROM before
  WHERE other IN (SELECT pos FROM reps) AND pos NOT IN (SELECT pos FROM reps)
  QUALIFY row_number() OVER (PARTITION BY pos ORDER BY weight DESC, other) = 1
)
SELECT a.entry, b.entry AS representative, weight
FROM choice JOIN placed a ON a.pos = choice.pos JOIN placed b ON b.pos = choice.other
