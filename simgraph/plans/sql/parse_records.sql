-- Split export lines named as protein records; rows of fewer than six fields drop.
WITH l AS (
  SELECT path, line_no, regexp_replace(line, '\r$', '') AS t FROM tsv_lines
), h AS (
  SELECT path, t AS header FROM l WHERE line_no = 1
), scanned AS (
  SELECT l.path, l.line_no, string_split(l.t, chr(9)) AS fields
  FROM l LEFT JOIN h ON h.path = l.path
  WHERE h.header IS NULL OR l.t <> h.header
), parsed AS (
  SELECT path, line_no, fields[1] AS entry, fields[2] AS entry_name, fields[3] AS protein_names, fields[4] AS gene_names,
         fields[5] AS organism, fields[6] AS sequence,
         CASE WHEN len(fields) >= 7 THEN fields[7] END AS ec_number,
         CASE WHEN len(fields) >= 8 THEN fields[8] END AS interpro
  FROM scanned WHERE len(fields) >= 6
)
SELECT * FROM parsed
