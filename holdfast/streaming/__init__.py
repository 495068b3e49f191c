"""Structured Streaming jobs that update tables incrementally.

Each ``start_*`` function takes a stream and returns the running query. Each ``stream_*`` job reads
an input table as a stream, processes all available data, and returns the resulting table. A rerun
with the same ``output_dir`` processes only new files. No job uses a watermark, because late data
must never be dropped.
"""
