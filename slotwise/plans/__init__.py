"""End-to-end jobs over a folder of input tables.

Each job takes a `SparkSession` and the folder that holds the input tables
as parquet (`queue_log_lines.parquet`, `host_log_lines.parquet`,
`queue_catalog.parquet`) and returns its result as a DataFrame.
"""
