"""Structured Streaming jobs that keep the lakehouse current as files arrive."""
