-- Records whose sequence uses only the twenty standard amino-acid letters.
SELECT entry, entry_name, protein_names, gene_names, organism, sequence, ec_number, interpro
FROM protein_entries
WHERE regexp_full_match(sequence, '[ACDEFGHIKLMNPQRSTVWY]*')
