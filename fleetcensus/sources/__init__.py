"""Readers for input tables, catalog responses and downloaded files."""
