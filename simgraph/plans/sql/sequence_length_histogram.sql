-- Curated sequence lengths in 50 equal-width bins.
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
), vals AS (SELECT CAST(length(sequence) AS DECIMAL(18, 3)) AS x FROM curated),
b AS (
  SELECT min(x) AS lo0, max(x) AS hi0 FROM vals
), bounds AS (
  SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo, CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi
  FROM b WHERE lo0 IS NOT NULL
), binned AS (
  SELECT CAST(least(floor((x - lo) * 50 / (hi - lo)), 49) AS INTEGER) AS bin FROM vals, bounds
), counts AS (SELECT bin, count(*) AS c FROM binned GROUP BY bin)
SELECT CAST(r.bin AS INTEGER) AS bin, CAST(lo AS DOUBLE) + r.bin * (CAST(hi AS DOUBLE) - CAST(lo AS DOUBLE)) / 50 AS lower,
       CAST(lo AS DOUBLE) + (r.bin + 1) * (CAST(hi AS DOUBLE) - CAST(lo AS DOUBLE)) / 50 AS upper,
       coalesce(c, 0) AS count
FROM bounds, (SELECT range AS bin FROM range(50)) r LEFT JOIN counts ON counts.bin = r.bin
