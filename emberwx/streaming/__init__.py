"""Structured Streaming jobs: topic to silver, landed files, table tails."""
