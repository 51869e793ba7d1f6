"""Structured Streaming jobs that update warehouse tables from the feeds."""
