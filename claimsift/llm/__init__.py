"""Prepare web pages and documents as training data for language models.

Each operator takes and returns DataFrames; ``jobs`` applies them to a directory of tables. The rest
of the library does not depend on this subpackage.
"""
