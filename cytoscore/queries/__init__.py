"""Predefined queries over a data directory containing one ``<table>.parquet`` per input table.

Every query is a function of ``(spark, data_dir)`` that returns a DataFrame. Queries that run a
job give it a new directory under ``spark.checkpoint.dir``. Queries expressible in plain SQL are
followed by a ``..._SQL`` constant in DuckDB's dialect, and the tests compare the two results.
"""
