"""Jobs: each takes (spark, base_dir) or DataFrames and returns a DataFrame.

``base_dir`` is a folder holding the input tables as ``<name>.parquet``.
"""
