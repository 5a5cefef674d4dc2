"""Predefined queries that expose every job and report as a function of ``(spark, data_dir)``.

``data_dir`` is a directory of read-only input tables. Queries that modify tables work on copies in a new
warehouse inside the shared folder. The site and dates come from :mod:`lapsewatch.queries.defaults`;
to use other values, call the underlying plan or report directly.

Each module's companion ``<module>_sql`` is an independent DuckDB SQL reference implementation for the tests.
"""
