"""Curation pipelines and business queries of the three domains.

Plan functions take and return DataFrames and stay lazy, with three kinds of
jobs as exceptions: a lookup's size check before it is broadcast (it reads at
most bound+1 rows), reliable checkpoints of derived tables that are read more
than once (lookups aggregated from the data, model features), and the
convergence tests and model fitting of the iterative operators. Each query that
can be stated in plain SQL carries a DuckDB reference query beside it (a module
constant ending in ``_SQL``) that the tests compare against; those SQL texts
read the raw tables registered as views under their own names.
"""
