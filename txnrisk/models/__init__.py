"""Learners that run each training pass as a Spark job, and their fitted models."""
