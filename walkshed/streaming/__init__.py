"""streaming of walkshed."""
