"""Batch writers: partitioned tables, CSV exports and text reports."""
