"""Readers and writers for input tables, keyed tables, CSV, JSON, HTML and landed files."""
