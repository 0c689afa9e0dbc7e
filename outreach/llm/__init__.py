"""Operators for large text corpora: cleaning, de-duplication, scoring, encoding."""
