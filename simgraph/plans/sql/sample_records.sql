-- Records whose entry hashes below 5% of the 32-bit range, seed 42.
SELECT entry, entry_name, protein_names, gene_names, organism, sequence, ec_number, interpro
FROM protein_entries
WHERE ('0x' || substr(md5('42:' || coalesce(entry, '')), 1, 8))::BIGINT < 0.05 * 4294967296
