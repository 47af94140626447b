"""Readers and writers for tables, delivered files, reports and intermediate results."""
