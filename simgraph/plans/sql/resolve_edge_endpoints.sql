-- Exported links matched at both ends to exported node rows.
SELECT k.source, k.target, k.weight, a.status AS source_status, b.status AS target_status
FROM link_rows k JOIN node_rows a ON a.id = k.source JOIN node_rows b ON b.id = k.target
