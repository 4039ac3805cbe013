"""Ready-to-run jobs over a folder of landing tables.

Each job takes ``(spark, data_dir)`` plus keyword parameters and returns a
DataFrame.  ``data_dir`` holds one Parquet file per table
(``sensor_readings.parquet`` and so on).
"""
