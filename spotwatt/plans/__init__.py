"""End-to-end jobs: each takes ``(spark, tables_dir)`` plus parameters and returns a DataFrame."""
