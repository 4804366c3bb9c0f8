-- Records with a valid sequence and at least one valid domain, carrying the valid domains.
WITH v AS (
  SELECT *, list_filter(string_split(interpro, ';'), lambda x: regexp_full_match(x, 'IPR[0-9]+')) AS domains
  FROM protein_entries
  WHERE regexp_full_match(sequence, '[ACDEFGHIKLMNPQRSTVWY]*') AND interpro IS NOT NULL
)
SELECT entry, entry_name, protein_names, gene_names, organism, sequence, ec_number, interpro, domains
FROM v WHERE len(domains) > 0
