"""Preparing text for language-model training: cleaning, deduplication, packing and sharding."""
