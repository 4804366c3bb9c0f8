-- The ten organisms with most nodes.
WITH nodes AS (
  SELECT entry AS id, coalesce(protein_names, '') AS name, coalesce(gene_names, '') AS gene,
         coalesce(organism, '') AS organism,
         list_filter(string_split(interpro, ';'), lambda x: x <> '') AS domains,
         CASE WHEN ec_number <> '' THEN 'Known' ELSE 'Unknown' END AS status
  FROM protein_entries
  WHERE entry <> '' AND sequence <> '' AND interpro <> ''
), c AS (SELECT organism, count(*) AS proteins FROM nodes GROUP BY organism)
SELECT CAST(row_number() OVER (ORDER BY proteins DESC, organism) AS INTEGER) AS rank, organism, proteins FROM c ORDER BY proteins DESC, organism LIMIT 10
