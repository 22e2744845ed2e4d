"""Readers with validation, and tables that stay consistent across job interruptions and reruns."""
