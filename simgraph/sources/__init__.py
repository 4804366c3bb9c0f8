"""Sources: protein exports as TSV lines, node and edge CSV, JSON-line and CSV parts."""

__all__ = [
]
