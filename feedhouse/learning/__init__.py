"""Models trained on event data and evaluated on held-out data."""
