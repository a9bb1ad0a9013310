"""NumPy kernels that run on one Arrow batch inside a Spark task.

Spark's ``levenshtein`` fills the edit matrix cell by cell and does not support custom costs,
ambiguity codes or semi-global alignment. These kernels are vectorized across all pairs in a batch.
Spark handles pairing, ranking, grouping and everything else.
"""
