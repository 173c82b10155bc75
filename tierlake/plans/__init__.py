"""Batch jobs: layer loads, warehouse upserts, fact tables, audits and models."""
