"""Structured Streaming jobs: ingest, running term frequency, running distinct counts, and the whole service."""
