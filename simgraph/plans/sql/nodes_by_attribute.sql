-- Exported node rows whose status is exactly 'Known'.
SELECT id, name, gene, organism, domains, status FROM node_rows WHERE status IN ('Known')
