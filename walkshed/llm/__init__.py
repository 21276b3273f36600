"""Preparing text corpora for language-model training: cleaning, deduplicating, packing, sharding."""
