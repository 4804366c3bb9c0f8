-- The first five nodes by id, name, gene, organism, status and domain text.
WITH nodes AS (
  SELECT entry AS id, coalesce(protein_names, '') AS name, coalesce(gene_names, '') AS gene,
         coalesce(organism, '') AS organism,
         list_filter(string_split(interpro, ';'), lambda x: x <> '') AS domains,
         CASE WHEN ec_number <> '' THEN 'Known' ELSE 'Unknown' END AS status
  FROM protein_entries
  WHERE entry <> '' AND sequence <> '' AND interpro <> ''
)
SELECT CAST(row_number() OVER (ORDER BY id, name, gene, organism, status, array_to_string(domains, ';')) AS INTEGER) AS rank, id, name, gene, organism, domains, status FROM nodes ORDER BY rank LIMIT 5
