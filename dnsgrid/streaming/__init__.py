"""Structured Streaming jobs: ingest, enrichment, upserts and window counts.

Parsing and enrichment reuse the batch operators unchanged; this package
adds sources, sinks, triggers and checkpoints.
"""
