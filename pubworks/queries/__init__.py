"""Predefined queries over a data directory that contains one Parquet table per input.

Each query takes `(spark, data_dir)` and returns a DataFrame. Queries that run a job give it a new
output directory under `spark.checkpoint.dir`. Where a query can be expressed in SQL, the adjacent
`NAME_SQL` constant is a DuckDB reference implementation, written for clarity rather than scale.
"""
