"""Graph algorithms used by the matchers.

A graph is a DataFrame with one row per edge. `src` and `dst` are node keys, and `scope` identifies
independent subproblems. Node attributes are denormalized onto the edges as `src_*` and `dst_*`.
All other columns are passed through.
"""
