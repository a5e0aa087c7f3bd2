"""Operators for preparing text corpora: deduplication, filtering, token counts, mixing, sharding and chat formatting."""
