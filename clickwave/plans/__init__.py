"""Named jobs over a folder of project tables.

Every job is a function of ``(spark, data_dir)`` that reads the tables it
needs from ``data_dir`` and returns its result as a ``DataFrame``.  Where a
job's result can be stated in SQL, the statement sits beside it as a
constant ending in ``_SQL``, written for DuckDB over views named after the
tables; the tests compare the two.
"""
