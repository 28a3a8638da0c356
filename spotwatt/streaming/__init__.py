"""Structured Streaming jobs: hourly costs from arriving documents, and cost-file ingestion."""
