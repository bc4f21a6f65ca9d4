"""Structured Streaming jobs: the consumer that cleans each micro-batch into the stored
tables, and running aggregates kept across restarts."""
