"""Structured Streaming jobs: ingest files as they land and keep stateful results."""
