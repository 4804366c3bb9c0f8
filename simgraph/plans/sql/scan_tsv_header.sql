-- Export lines read by header name: tab-separated, a field opening with a double quote runs to the next single
-- quote (tabs included), then any text to the tab; with no closing quote it runs to the end of the line. A doubled
-- quote inside stands for one, and empty fields are null.
WITH l AS (
  SELECT path, line_no, regexp_replace(line, '\r$', '') AS t FROM tsv_lines
), h AS (
  SELECT path, string_split(t, chr(9)) AS names FROM l WHERE line_no = 1
), rows AS (
  SELECT l.path, l.line_no, h.names,
         list_transform(
           regexp_extract_all(l.t, '("(?:[^"]|"")*"(?:[^"\t][^\t]*)?|"(?:[^"]|"")*$|[^\t]*)(?:\t|$)', 1),
           lambda f: CASE
             WHEN regexp_full_match(f, '"(?:[^"]|"")*"(?:[^"].*)?')
               THEN replace(regexp_extract(f, '^"((?:[^"]|"")*)"', 1), '""', '"')
                    || regexp_extract(f, '^"(?:[^"]|"")*"(.*)$', 1)
             WHEN starts_with(f, '"') THEN replace(f[2:], '""', '"')
             ELSE f END) AS v
  FROM l JOIN h ON h.path = l.path
  WHERE l.line_no <> 1 AND l.t <> ''
), named AS (
  SELECT path, line_no,
         v[list_position(names, 'Entry')] AS entry,
         v[list_position(names, 'Entry Name')] AS entry_name,
         v[list_position(names, 'Protein names')] AS protein_names,
         v[list_position(names, 'Gene Names')] AS gene_names,
         v[list_position(names, 'Organism')] AS organism,
         v[list_position(names, 'Sequence')] AS sequence,
         v[list_position(names, 'EC number')] AS ec_number,
         v[list_position(names, 'InterPro')] AS interpro
  FROM rows
)
SELECT path, line_no, nullif(entry, '') AS entry, nullif(entry_name, '') AS entry_name,
       nullif(protein_names, '') AS protein_names, nullif(gene_names, '') AS gene_names,
       nullif(organism, '') AS organism, nullif(sequence, '') AS sequence,
       nullif(ec_number, '') AS ec_number, nullif(interpro, '') AS interpro
FROM named
