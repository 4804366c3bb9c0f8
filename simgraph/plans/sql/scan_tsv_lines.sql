-- Export lines split at tabs, every copy of each file's header dropped.
WITH l AS (
  SELECT path, line_no, regexp_replace(line, '\r$', '') AS t FROM tsv_lines
), h AS (
  SELECT path, t AS header FROM l WHERE line_no = 1
), scanned AS (
  SELECT l.path, l.line_no, string_split(l.t, chr(9)) AS fields
  FROM l LEFT JOIN h ON h.path = l.path
  WHERE h.header IS NULL OR l.t <> h.header
)
SELECT path, line_no, fields FROM scanned
