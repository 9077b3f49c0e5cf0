"""Whole jobs over a folder of tables: each is a function ``(spark, data_dir, ...)``."""
