"""Data quality and load dry-run reports for raw deliveries. Audits do not write to any table."""
