"""Readers and writers for input tables, CSV files, stored indexes, dumps and reports."""
