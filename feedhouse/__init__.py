"""A PySpark lakehouse (bronze, silver, gold) for the activity feed of a code-hosting site."""

__version__ = "0.1.0"
