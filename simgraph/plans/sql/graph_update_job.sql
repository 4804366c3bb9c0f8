-- Annotation edges that differ after the export lines replaced the records of their entries.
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
), old AS (
  SELECT entry, ec_number, interpro FROM protein_entries
  WHERE entry <> '' AND sequence <> '' AND interpro <> ''
  QUALIFY row_number() OVER (PARTITION BY entry
  ORDER BY entry_name NULLS FIRST, protein_names NULLS FIRST, gene_names NULLS FIRST, organism NULLS FIRST,
           sequence NULLS FIRST, ec_number NULLS FIRST, interpro NULLS FIRST) = 1
), new AS (
  SELECT entry, ec_number, interpro FROM parsed
  WHERE entry <> '' AND sequence <> '' AND interpro <> ''
  QUALIFY row_number() OVER (PARTITION BY entry
  ORDER BY entry_name NULLS FIRST, protein_names NULLS FIRST, gene_names NULLS FIRST, organism NULLS FIRST,
           sequence NULLS FIRST, ec_number NULLS FIRST, interpro NULLS FIRST) = 1
), updated AS (
  SELECT * FROM new UNION ALL SELECT * FROM old WHERE entry NOT IN (SELECT entry FROM new)
), old_sets AS (
  SELECT entry, ec_number <> '' AS known, list_distinct(list_filter(string_split(interpro, ';'), lambda x: x <> '')) AS s FROM old
), old_toks AS (
  SELECT entry, coalesce(known, false) AS known, unnest(s) AS tok FROM old_sets
), old_edges AS (
  SELECT source, target, i / (len(a.s) + len(b.s) - i) AS weight
  FROM (SELECT a.entry AS source, b.entry AS target, count(*) AS i FROM old_toks a JOIN old_toks b USING (tok)
        WHERE NOT a.known AND b.known GROUP BY a.entry, b.entry)
  JOIN old_sets a ON a.entry = source JOIN old_sets b ON b.entry = target
  WHERE i * 10 > 7 * (len(a.s) + len(b.s) - i)
), new_sets AS (
  SELECT entry, ec_number <> '' AS known, list_distinct(list_filter(string_split(interpro, ';'), lambda x: x <> '')) AS s FROM updated
), new_toks AS (
  SELECT entry, coalesce(known, false) AS known, unnest(s) AS tok FROM new_sets
), new_edges AS (
  SELECT source, target, i / (len(a.s) + len(b.s) - i) AS weight
  FROM (SELECT a.entry AS source, b.entry AS target, count(*) AS i FROM new_toks a JOIN new_toks b USING (tok)
        WHERE NOT a.known AND b.known GROUP BY a.entry, b.entry)
  JOIN new_sets a ON a.entry = source JOIN new_sets b ON b.entry = target
  WHERE i * 10 > 7 * (len(a.s) + len(b.s) - i)
)
SELECT source, target,
       CASE WHEN o.weight IS NULL THEN 'added' WHEN n.weight IS NULL THEN 'removed' ELSE 'changed' END AS change,
       o.weight AS old_weight, n.weight AS new_weight
FROM old_edges o FULL JOIN new_edges n USING (source, target)
WHERE o.weight IS DISTINCT FROM n.weight
