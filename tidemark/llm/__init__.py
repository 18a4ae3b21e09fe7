"""Preparing text for language-model training: extraction, archives, language, duplicates,
leaked benchmarks, scoring, mixing, sharding, chat windows and fingerprints.

Every operator takes and returns DataFrames. Nothing else in the library imports this package.
"""
