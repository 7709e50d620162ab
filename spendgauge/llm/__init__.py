"""Operators for preparing text corpora: filtering, deduplication, scoring, search and packing."""
