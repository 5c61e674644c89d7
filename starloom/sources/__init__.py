"""Readers, staging loaders and sinks."""
