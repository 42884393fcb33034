"""Operators for preparing text corpora, pages and vectors for language-model training."""
