"""Readers and writers: Parquet tables, topic streams, exported files, sinks."""
