-- Every record with status Known when its EC number is present, else Unknown.
SELECT entry, entry_name, protein_names, gene_names, organism, sequence, ec_number, interpro,
       CASE WHEN ec_number <> '' THEN 'Known' ELSE 'Unknown' END AS status
FROM protein_entries
