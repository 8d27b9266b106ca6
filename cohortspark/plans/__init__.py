"""Predefined jobs over the tables of a data repository.

Every job takes a SparkSession and the directory containing the tables, and returns a DataFrame. Jobs that
write also take an ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
Where a job's result can be expressed in plain SQL, the equivalent DuckDB query is stored alongside it.
"""
