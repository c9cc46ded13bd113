"""Operators that prepare text for language-model training: tokenization,
extraction, filtering, deduplication, search and packing."""
