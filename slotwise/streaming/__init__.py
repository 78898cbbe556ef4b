"""Structured Streaming versions of the ingest and usage jobs.

Log lines arrive as new parquet files in a folder; each job keeps its
progress in a checkpoint folder, so a stopped job restarts where it left off
without losing or repeating rows.
"""
