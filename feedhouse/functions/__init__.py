"""Column expressions shared by all jobs: times, names, event types and strict JSON."""
