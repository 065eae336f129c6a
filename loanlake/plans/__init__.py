"""Jobs of the layered flow.

Each job takes a SparkSession and the folder holding the input tables (one
``<name>.parquet`` per table) and returns a DataFrame.  Jobs that must write a
table do so below a fresh folder under ``spark.checkpoint.dir`` and return the
table read back.
"""
