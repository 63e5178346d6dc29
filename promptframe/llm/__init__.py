"""Preparation of training text: filtering, deduplication, mixing, packing and encoding.

Each module holds one operator on DataFrames; ``queries`` applies them to a folder
of tables.  Nothing else in the library imports this subpackage.
"""
