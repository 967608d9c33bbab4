"""Structured Streaming jobs: file ingestion, running totals and upload notifications."""
