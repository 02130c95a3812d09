"""Whole jobs over a folder of tables; each (spark, data_dir) function returns its result."""
