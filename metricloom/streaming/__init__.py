"""Structured Streaming jobs over Parquet files that land in ``<landing>/<table>/``.

Each job stores its checkpoint under its target. By default it processes the available files and
returns, and the next call resumes from the checkpoint. With ``every``, it keeps running at that
trigger interval.
"""
