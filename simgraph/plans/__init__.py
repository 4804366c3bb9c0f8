"""Plans: the graph presets, end-to-end jobs and ready-made queries over a table folder."""
