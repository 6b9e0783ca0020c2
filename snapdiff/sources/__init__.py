"""Where data comes from and goes to: Parquet tables, the lake as a catalog
text table, state CSV files, CRM result pages, delta sinks, versioned tables
and the shared workspace under ``spark.checkpoint.dir``."""
