-- Edge records of each edges_json folder, as read back from its JSON array document.
SELECT regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder, line ->> 'source' AS source, line ->> 'target' AS target,
       TRY_CAST(line ->> 'weight' AS DOUBLE) AS weight
FROM part_lines
WHERE regexp_extract(path, '([^/]*)/[^/]*$', 1) = 'edges_json'
  AND starts_with(regexp_extract(path, '([^/]*)$', 1), 'part-')
  AND json_valid(line) AND json_type(line) = 'OBJECT'
