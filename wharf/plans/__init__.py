"""Queries and batch jobs over a folder of tables; each query takes ``(spark, tables_dir)``."""
