"""Readers and writers: Parquet, CSV, text, catalog tables, Kafka and file streams."""
