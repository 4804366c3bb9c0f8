-- Edge records of the JSON-line part files under edges_json folders; lines that are not objects drop.
SELECT path, line_no, line ->> 'source' AS source, line ->> 'target' AS target,
       TRY_CAST(line ->> 'weight' AS DOUBLE) AS weight
FROM part_lines
WHERE regexp_extract(path, '([^/]*)/[^/]*$', 1) = 'edges_json'
  AND starts_with(regexp_extract(path, '([^/]*)$', 1), 'part-')
  AND json_valid(line) AND json_type(line) = 'OBJECT'
