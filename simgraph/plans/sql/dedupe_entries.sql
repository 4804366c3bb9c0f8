-- One complete record per entry: the smallest by the other fields, nulls first.
WITH ranked AS (
  SELECT coalesce(entry, '') AS e, *,
         row_number() OVER (PARTITION BY coalesce(entry, '')
                            ORDER BY entry_name NULLS FIRST, protein_names NULLS FIRST, gene_names NULLS FIRST,
                                     organism NULLS FIRST, sequence NULLS FIRST, ec_number NULLS FIRST,
                                     interpro NULLS FIRST) AS rn
  FROM protein_entries
  WHERE sequence <> '' AND interpro <> ''
)
SELECT e AS entry, entry_name, protein_names, gene_names, organism, sequence, ec_number, interpro
FROM ranked WHERE rn = 1
