"""Operators for preparing text corpora: quality, copies, repeated passages, tokens, languages, personal data."""
