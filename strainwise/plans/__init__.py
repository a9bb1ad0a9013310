"""Ready-made queries, each a function of a session and a data folder.

The folder's tables are listed in ``strainwise.sources.tables``. Whatever a query has to write goes
to scratch space. Where plain SQL can state a result, a DuckDB statement stands beside the query,
and the tests compare the two.
"""
