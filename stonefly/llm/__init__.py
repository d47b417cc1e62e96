"""Preparing text corpora for training language models, from web archives to packed sequences."""
