"""Batch jobs: each reads from paths, chains operators and writes its results."""
