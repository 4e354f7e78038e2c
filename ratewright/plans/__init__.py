"""Runnable jobs: each reads the site's tables, applies operators and returns a DataFrame.

Every job is called as ``job(spark, data_dir)``. Jobs that write output also take ``out_dir``,
which defaults to a new directory under ``spark.checkpoint.dir``. Unless documented otherwise, jobs
use *valid* ratings: rows with both ids and a rating from 0.5 to 5, including duplicates.

The ``*_sql`` modules reimplement the deterministic results in plain DuckDB SQL, and the tests
compare the two implementations.
"""
