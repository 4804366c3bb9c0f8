-- Annotation nodes whose distinct domain set holds each domain token.
WITH nodes AS (
  SELECT list_distinct(list_filter(string_split(interpro, ';'), lambda x: x <> '')) AS s
  FROM protein_entries
  WHERE entry <> '' AND sequence <> '' AND interpro <> ''
)
SELECT domain, count(*) AS proteins FROM (SELECT unnest(s) AS domain FROM nodes) GROUP BY domain
