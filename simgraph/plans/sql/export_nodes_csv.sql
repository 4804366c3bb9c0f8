-- Nodes as written to and read back from CSV, domains joined by '|'; empty text counts as null.
WITH nodes AS (
  SELECT entry AS id, coalesce(protein_names, '') AS name, coalesce(gene_names, '') AS gene,
         coalesce(organism, '') AS organism,
         list_filter(string_split(interpro, ';'), lambda x: x <> '') AS domains,
         CASE WHEN ec_number <> '' THEN 'Known' ELSE 'Unknown' END AS status
  FROM protein_entries
  WHERE entry <> '' AND sequence <> '' AND interpro <> ''
)
SELECT nullif(id, '') AS id, nullif(name, '') AS name, nullif(gene, '') AS gene, nullif(organism, '') AS organism, nullif(array_to_string(domains, '|'), '') AS domains, status FROM nodes
