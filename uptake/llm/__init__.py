"""Corpus preprocessing for LLM training: filtering, deduplication, mixing and tokenization.

Nothing else in the library imports this package.
"""
