"""Data quality audits that report missing, late, duplicate or inconsistent data in each layer."""
