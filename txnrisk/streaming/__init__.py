"""Structured Streaming jobs that score, explain and monitor rows as they arrive."""
