"""Graph-based approximate nearest neighbour (ANN) indexing and search by Euclidean distance.

Vectors are ignored if they are null, all zero, contain a null or non-finite component, or have no
id. Shorter vectors are zero-padded. Identical vectors are deduplicated into a single graph node,
and duplicate rows count once.
"""
