"""Every job and report exposed as a function of ``(spark, data_dir)``.

``data_dir`` contains one ``<table>.parquet`` per input table. Queries that run a job give it a new
output folder in the shared workspace. Where a result can be expressed in SQL, the matching ``*_sql``
module provides a DuckDB reference query, and the tests compare the two results.
"""
