-- Exported node rows at either end of a link whose weight text is exactly '1.0'.
WITH ids AS (
  SELECT source AS id FROM link_rows WHERE weight IN ('1.0')
  UNION SELECT target FROM link_rows WHERE weight IN ('1.0')
)
SELECT id, name, gene, organism, domains, status FROM node_rows WHERE id IN (SELECT id FROM ids WHERE id IS NOT NULL)
