"""Batch jobs that transform downloaded feed archives into the gold star schema."""
