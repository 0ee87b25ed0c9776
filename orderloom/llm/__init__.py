"""Corpus preparation for language model training: filtering, deduplication, mixing, formatting and packing.

Each operator is a module of DataFrame transformations, and `queries` applies them to the source tables.
The rest of the library does not depend on this package.
"""
