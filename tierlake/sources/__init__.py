"""Data sources and sinks: extracts, stored tables, field mappings and message brokers."""
