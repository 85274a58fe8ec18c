"""Preparation of text corpora: quality, duplicates, leaks, mixing, sharding and formatting."""
