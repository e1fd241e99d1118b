"""End-to-end jobs: each reads the landed tables from a folder and returns a DataFrame.

Every job takes ``(spark, data_dir)``; ``data_dir`` holds one Parquet file per
table (``accel_readings.parquet``, ``archives.parquet``, ...).  Beside each job
sits, where the result can be stated in SQL, a DuckDB query over the same
tables that computes it; the tests compare the two.
"""
