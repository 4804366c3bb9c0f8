-- Organism names one typing error apart, with equal digits: all pairs of names, by edit distance with swaps.
WITH names AS (
  SELECT organism AS name, count(*) AS n, regexp_replace(organism, '[^0-9]', '', 'g') AS digits
  FROM protein_entries WHERE organism <> '' GROUP BY organism
)
SELECT a.name, a.n AS name_rows, b.name AS likely_name, b.n AS likely_rows
FROM names a JOIN names b ON a.digits = b.digits AND (a.n < b.n OR (a.n = b.n AND a.name > b.name))
WHERE damerau_levenshtein(a.name, b.name) = 1
