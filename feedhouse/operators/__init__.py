"""Operators shared by the jobs: contract validation, cleaning, quality checks, joins and merges."""
