-- Graph nodes of records with entry, sequence and InterPro present.
SELECT entry AS id, coalesce(protein_names, '') AS name, coalesce(gene_names, '') AS gene,
       coalesce(organism, '') AS organism,
       list_filter(string_split(interpro, ';'), lambda x: x <> '') AS domains,
       CASE WHEN ec_number <> '' THEN 'Known' ELSE 'Unknown' END AS status
FROM protein_entries
WHERE entry <> '' AND sequence <> '' AND interpro <> ''
