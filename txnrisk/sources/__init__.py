"""Readers and writers: input tables, CSV files, reports, stored splits, the run log and the registry."""
