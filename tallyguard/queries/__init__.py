"""Predefined queries that run the jobs and reports against a data directory.

Every query takes ``(spark, data_dir)`` and returns a DataFrame; :mod:`tallyguard.queries.inputs`
defines the input tables. Any output is written to a unique path in the shared directory.

Where a result can be expressed in plain SQL, a reference statement follows the query, written in
the DuckDB dialect over views named after the tables. It is a concise specification of the result,
and the tests validate the query against it.
"""
