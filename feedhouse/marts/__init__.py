"""Data marts with exact and approximate metrics for repositories and accounts."""
