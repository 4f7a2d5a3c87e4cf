"""Structured Streaming jobs that read Parquet files from landing directories. Each job resumes from its checkpoint."""
