"""Entry points for running each of the library's jobs against an archive.

Each query is a function of ``(spark, data_dir)`` that returns a DataFrame, where ``data_dir`` holds the tables of
:class:`~tickloom.sources.archive.Archive`. Queries that write data use scratch space.

Where a result can be expressed in SQL, a constant next to the query defines it in DuckDB SQL over the archive's tables.
The tests validate the distributed implementation against this reference SQL.
"""
