"""Operators for preparing text corpora: counting, scoring, deduplicating, searching and encoding."""
