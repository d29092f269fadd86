"""Structured Streaming versions of the landing, marts, checks and dedupe.

Each job reads arriving Parquet files with a declared schema, keeps its
progress and aggregation state in a checkpoint, and can be stopped and
restarted without losing or double-counting rows.
"""
