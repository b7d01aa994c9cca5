"""Jobs and queries over the tables in ``sources.catalog``, with one package per domain.

A *job* takes input paths and an output directory. A *query* takes a session and a data directory and returns a
DataFrame; queries that also write reports take an optional ``output_dir``. Each package's ``sql``
module holds DuckDB reference implementations of its queries, and the tests compare the results.
"""
