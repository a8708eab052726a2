"""Preparing text corpora for language-model training: cleaning, de-duplication, search and packing."""
