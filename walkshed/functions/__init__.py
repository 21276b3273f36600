"""functions of walkshed."""
