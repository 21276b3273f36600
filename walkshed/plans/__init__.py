"""plans of walkshed."""
