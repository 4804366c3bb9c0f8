-- Nodes shaped as graph vertices with an attribute struct.
SELECT entry AS id,
       {'name': coalesce(protein_names, ''), 'gene': coalesce(gene_names, ''), 'organism': coalesce(organism, ''),
        'domains': list_filter(string_split(interpro, ';'), lambda x: x <> ''),
        'status': CASE WHEN ec_number <> '' THEN 'Known' ELSE 'Unknown' END} AS attributes
FROM protein_entries
WHERE entry <> '' AND sequence <> '' AND interpro <> ''
