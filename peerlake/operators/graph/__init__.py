"""Graph algorithms over DataFrames of ``(source, target)`` edges.

Each iteration is a join and a partial aggregation, written to the shared scratch folder, so
high-degree nodes are aggregated before the shuffle and a lost executor costs at most one iteration.
Edges are read many times and should be materialized by the caller.
"""
