"""Preparation of text corpora for language-model training: scoring, dedup, extraction and packing."""
