-- Curated records linked both ways above Jaccard 0.5 within a size band of 5, plus self-loops.
WITH ranked AS (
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
         len(a.domains) + len(b.domains) - len(list_intersect(a.domains, b.domains)) AS u
  FROM cand JOIN curated a ON a.entry = cand.src JOIN curated b ON b.entry = cand.dst
  WHERE abs(len(a.domains) - len(b.domains)) <= 5
), edges AS (
  SELECT src, dst, i::DOUBLE / u AS weight FROM scored WHERE i * 10 > 5 * u
  UNION ALL
  SELECT entry, entry, 1.0::DOUBLE FROM curated
)
SELECT src, dst, weight FROM edges
