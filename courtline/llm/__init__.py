"""Preparing text for language-model training: cleaning, deduplication, scoring, packing.

Nothing outside this package imports it.
"""
