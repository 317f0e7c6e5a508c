"""Preparation of text corpora for language-model training.

Each module holds one operator that takes and returns DataFrames, and the job
that applies it to a location's tables.
"""
