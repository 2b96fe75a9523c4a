"""Text-corpus operators: classification, extraction, duplicate removal, decontamination and packing.

Each module holds one operator with its own parameters. ``jobs`` applies them to a
folder of landed tables. Nothing else in the library imports this package.
"""
