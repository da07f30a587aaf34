"""Graph algorithms on an edge DataFrame with columns `source`, `target` and `weight`.

An undirected graph lists each edge in both directions. Edges are scanned repeatedly, so they should
be materialized first. Each algorithm checkpoints its state to truncate lineage and limit
recomputation after executor loss. Edges of high-degree nodes are salted across several tasks.
"""
