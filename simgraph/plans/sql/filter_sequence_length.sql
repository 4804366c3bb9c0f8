-- Records whose sequence has 1 to 10,000 characters.
SELECT entry, entry_name, protein_names, gene_names, organism, sequence, ec_number, interpro
FROM protein_entries
WHERE length(sequence) BETWEEN 1 AND 10000
