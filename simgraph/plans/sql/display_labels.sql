-- Node label and four-line hover title.
WITH nodes AS (
  SELECT entry AS id, coalesce(protein_names, '') AS name, coalesce(gene_names, '') AS gene,
         coalesce(organism, '') AS organism,
         list_filter(string_split(interpro, ';'), lambda x: x <> '') AS domains,
         CASE WHEN ec_number <> '' THEN 'Known' ELSE 'Unknown' END AS status
  FROM protein_entries
  WHERE entry <> '' AND sequence <> '' AND interpro <> ''
)
SELECT id, id AS label, 'Gene: ' || gene || chr(10) || 'Organism: ' || organism || chr(10) || 'Domains: ' || array_to_string(domains, ', ') || chr(10) || 'Status: ' || status AS title FROM nodes
