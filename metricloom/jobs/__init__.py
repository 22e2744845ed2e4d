"""Idempotent batch jobs that read a source and write under a target folder.

Dates and the current time are always passed in, so a scheduler can retry or backfill any run.
"""
