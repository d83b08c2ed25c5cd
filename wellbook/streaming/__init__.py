"""Structured Streaming jobs that incrementally update the raw table, fact table and monitor.

Revisions can arrive years late, so the jobs use no watermarks and state never expires.
"""
