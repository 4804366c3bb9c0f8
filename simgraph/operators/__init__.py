"""Operators: DataFrame-to-DataFrame steps for records, similarity joins, graphs, statistics and sinks."""
