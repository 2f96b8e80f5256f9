"""Batch sources, lake layers and Parquet sinks."""
