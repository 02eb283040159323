"""End-to-end jobs: each reads the tables of a data folder and returns a DataFrame.

Every function takes ``(spark, tables_dir)``; ``tables_dir`` holds one Parquet
dataset per table.  Where a job's result can be stated in SQL, the SQL sits
beside it as a constant named ``<JOB>_SQL``, written for DuckDB over views
named after the tables, and the test suite compares the two.
"""
