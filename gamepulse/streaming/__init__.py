"""Structured Streaming versions of the daily reports.

Each job reads a log as a file stream, keeps its progress in a checkpoint
folder (so a restart resumes without counting a row twice) and publishes
changed rows to a keyed serving table by upsert.
"""
