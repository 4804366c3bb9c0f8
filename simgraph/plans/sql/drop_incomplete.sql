-- Records with entry, sequence and InterPro each neither null nor empty.
SELECT entry, entry_name, protein_names, gene_names, organism, sequence, ec_number, interpro
FROM protein_entries
WHERE entry <> '' AND sequence <> '' AND interpro <> ''
