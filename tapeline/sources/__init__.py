"""Data sources: the exchange API, Parquet archives and Kafka topics."""
