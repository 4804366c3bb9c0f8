-- Curated export records linked both ways above Jaccard 0.5 within a size band of 5, plus self-loops.
WITH l AS (
  SELECT path, line_no, regexp_replace(line, '\r$', '') AS t FROM tsv_lines
), h AS (
  SELECT path, t AS header FROM l WHERE line_no = 1
), scanned AS (
  SELECT l.path, l.line_no, string_split(l.t, chr(9)) AS fields
  FROM l LEFT JOIN h ON h.path = l.path
  WHERE h.header IS NULL OR l.t <> h.header
), rows AS (
  SELECT path, line_no, len(fields) < 6 AS short,
         CASE WHEN NOT (len(fields) = 1 AND fields[1] = '') THEN fields[1] END AS first_field,
         CASE WHEN len(fields) >= 6 THEN fields[1] END AS entry,
         CASE WHEN len(fields) >= 6 THEN fields[2] END AS entry_name,
         CASE WHEN len(fields) >= 6 THEN fields[3] END AS protein_names,
         CASE WHEN len(fields) >= 6 THEN fields[4] END AS gene_names,
         CASE WHEN len(fields) >= 6 THEN fields[5] END AS organism,
         CASE WHEN len(fields) >= 6 THEN fields[6] END AS sequence,
         CASE WHEN len(fields) >= 7 THEN fields[7] END AS ec_number,
         CASE WHEN len(fields) >= 8 THEN fields[8] END AS interpro
  FROM scanned
), flagged AS (
  SELECT *, NOT short AND coalesce(sequence <> '', false) AND coalesce(interpro <> '', false) AS complete FROM rows
), winners AS (
  SELECT path, line_no FROM (
    SELECT path, line_no, row_number() OVER (PARTITION BY coalesce(entry, '')
      ORDER BY entry_name NULLS FIRST, protein_names NULLS FIRST, gene_names NULLS FIRST, organism NULLS FIRST,
               sequence NULLS FIRST, ec_number NULLS FIRST, interpro NULLS FIRST, path, line_no) AS rn
    FROM flagged WHERE complete
  ) WHERE rn = 1
), trace AS (
  SELECT f.*, w.path IS NOT NULL AS winner,
         CASE WHEN interpro IS NULL THEN []::VARCHAR[]
              ELSE list_sort(list_distinct(list_filter(string_split(interpro, ';'), lambda x: regexp_full_match(x, 'IPR[0-9]+')))) END AS domains
  FROM flagged f LEFT JOIN winners w ON w.path = f.path AND w.line_no = f.line_no
), ruled AS (
  SELECT *, CASE WHEN short THEN 'short_row'
                 WHEN NOT complete THEN 'incomplete'
                 WHEN NOT winner THEN 'duplicate'
                 WHEN NOT regexp_full_match(sequence, '[ACDEFGHIKLMNPQRSTVWY]*') THEN 'invalid_sequence'
                 WHEN len(domains) = 0 THEN 'no_valid_domain'
                 WHEN NOT (length(sequence) BETWEEN 1 AND 10000) THEN 'length' END AS rule
  FROM trace
), curated AS (
  SELECT coalesce(entry, '') AS entry, domains FROM ruled WHERE rule IS NULL
), toks AS (
  SELECT entry, unnest(domains) AS tok FROM curated
), cand AS (
  SELECT DISTINCT a.entry AS src, b.entry AS dst FROM toks a JOIN toks b ON a.tok = b.tok WHERE a.entry <> b.entry
), scored AS (
  SELECT cand.src, cand.dst, len(list_intersect(a.domains, b.domains)) AS i,
         len(a.domains) + len(b.domains) - len(list_intersect(a.domains, b.domains)) AS u
  FROM cand JOIN curated a ON a.entry = cand.src JOIN curated b ON b.entry = cand.dst
  WHERE abs(len(a.domains) - len(b.domains)) <= 5
)
SELECT src, dst, i::DOUBLE / u AS weight FROM scored WHERE i * 10 > 5 * u
UNION ALL
SELECT entry, entry, 1.0::DOUBLE FROM curated
