-- Exported node rows labelled Protein, as written to and read back from the node file.
SELECT 'Protein' AS label, id, name, gene, organism, domains, status FROM node_rows
