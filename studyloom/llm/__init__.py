"""Operators that prepare text corpora for training: sharding, deduplication,
filtering, privacy, archives and packing."""
