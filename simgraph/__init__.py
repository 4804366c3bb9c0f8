"""simgraph: similarity graphs over protein records, built from Spark DataFrames.

Protein records carry a set of InterPro domain ids.  The library cleans and
validates the records, links them by the exact Jaccard similarity of their
domain sets, analyses the resulting graph (degrees, connected components,
PageRank, neighbourhoods, summaries) and exports nodes and edges as JSON lines,
CSV and files ready for a graph-database bulk import.

Every operator is a function from DataFrames to DataFrames, so it plans into
one Catalyst query and runs on any cluster size.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
