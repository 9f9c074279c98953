"""Structured Streaming jobs that read Parquet files from landing directories.

Results are independent of micro-batch boundaries and arrival order, and every job resumes from its checkpoint
with exactly-once semantics.
"""
