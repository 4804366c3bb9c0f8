-- Distinct entries of the clustering records.
WITH recs AS (
  SELECT row_number() OVER () AS rid, entry AS id,
         list_sort(list_distinct(list_filter(string_split(interpro, ';'), lambda x: x <> ''))) AS s
  FROM protein_entries
  WHERE entry IS NOT NULL AND interpro IS NOT NULL
)
SELECT DISTINCT id FROM recs
