"""Standard queries, each taking a Spark session and a directory of input tables.

Queries call the library with the parameters in :mod:`loadloom.queries.parameters`. Those that run
a job write its output to a new directory under ``spark.checkpoint.dir``. The ``sql`` directory has
DuckDB reference implementations of most queries, which the tests compare results against.
"""
