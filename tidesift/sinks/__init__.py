"""Append-only sinks for loads, with atomic and idempotent writes."""
