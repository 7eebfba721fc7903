"""End-to-end jobs over the raw tables of a data folder.

Every job is a function ``(spark, data_dir, ...) -> DataFrame`` that reads the tables it needs from
``data_dir`` and returns its result lazily. Jobs that write tables write them under a fresh folder
below ``spark.checkpoint.dir`` and return what they read back. Where a job's result can be stated
in SQL, the module holds that SQL as a constant named after what it computes; the tests run it in
DuckDB over the same Parquet files and compare.
"""
