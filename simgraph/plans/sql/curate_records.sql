-- Curated records: complete, one per entry, valid, normalised, 1 to 10,000 letters, classified.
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
)
SELECT * FROM curated
