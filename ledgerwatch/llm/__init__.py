"""Preparing text corpora for language-model training: cleaning, near duplicates, mixing and token files."""
