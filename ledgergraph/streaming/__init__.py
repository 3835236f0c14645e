"""Structured Streaming jobs: continuous ingestion of landed block files,
explorer answers as requests are logged, and hourly request volumes."""
