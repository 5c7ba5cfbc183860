"""cograph: entity co-occurrence graph analytics on Spark DataFrames.

Text lines and a dictionary of names (or any table of items that occur
together) become mentions, pair counts and a normalised weighted graph; the
graph is ranked with weighted PageRank and clustered with synchronous and
asynchronous label propagation. Every operator is a function from DataFrames
to DataFrames, so each stage of a run is one Catalyst plan and runs
distributed.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
