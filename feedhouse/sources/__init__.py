"""Readers and writers for input tables, lake tables, bronze folders and shared work folders."""
