"""Structured Streaming jobs that read from Parquet directories.

Each job stores its checkpoint in its output directory. When restarted with the same directory, it resumes from
that checkpoint with exactly-once semantics.
"""
