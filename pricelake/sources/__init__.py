"""Readers and writers for landed tables, raw files and published tables."""
