"""Preparing text corpora for language-model training: filtering, deduplication,
tokenising, packing, sharding and similarity search over whole tables."""
