"""Structured Streaming jobs: ingest, detection, live counts and the live map feed."""
