"""sources of walkshed."""
