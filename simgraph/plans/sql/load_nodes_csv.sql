-- Exported node rows with the domain text split at every '|'.
SELECT id, name, gene, organism, string_split(domains, '|') AS domains, status FROM node_rows
