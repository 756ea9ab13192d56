"""Jobs over a folder of Parquet tables; each takes ``(spark, base_dir)`` and returns a DataFrame."""
