"""Monitoring for data loads, with reports and models built from their metrics logs, readings and event logs."""
