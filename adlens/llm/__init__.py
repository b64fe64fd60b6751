"""Preparing text corpora for language-model training: cleaning, dedup, scoring, mixing, sharding and packing."""
