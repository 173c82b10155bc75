"""Batch and streaming jobs for a layered lakehouse, written with Spark's DataFrame API."""
