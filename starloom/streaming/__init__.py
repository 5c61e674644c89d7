"""Incremental ingestion and streaming aggregates over arriving log files."""
