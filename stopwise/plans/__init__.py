"""Prebuilt jobs. Each takes a SparkSession and an input directory, and returns a DataFrame.

Jobs that save tables, models or reports also take `output_dir`, which defaults to scratch space.
Each `<topic>_sql` module holds the DuckDB reference queries used to test `<topic>`.
"""
