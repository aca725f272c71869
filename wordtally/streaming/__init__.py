"""Structured Streaming versions of the counting jobs.

Headline posts arrive as Parquet files in a landing folder, landed files as
raw files in a drop folder.  Every job keeps its progress in a checkpoint
folder, so a restarted query resumes where it stopped, and publishes its
results with idempotent writes, so a micro-batch that is replayed after a
failure changes nothing.
"""
