"""Preparing text for language-model training: sharding, filtering,
formatting, scoring, de-duplication, packing and vector search."""
