"""operators of walkshed."""
