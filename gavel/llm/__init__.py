"""Operators that prepare training text: deduplication, decontamination, mixing, filters, scans and extraction.

Each module holds one operator with its own interface on DataFrames; ``jobs`` applies them to a
folder of tables.
"""
