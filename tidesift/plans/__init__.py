"""Batch write jobs for occurrence records: load, resume, merge, export and recovery."""
