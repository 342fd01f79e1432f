"""Data sinks: Parquet and JDBC tables with atomic commits, and generic Spark connectors."""
