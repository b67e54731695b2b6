"""Operators that prepare text for language-model training: extraction, filtering, deduplication, tokenising."""
