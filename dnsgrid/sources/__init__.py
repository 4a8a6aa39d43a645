"""Readers for the warehouse's inputs: tables, exports, topics and dimensions."""
