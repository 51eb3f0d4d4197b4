"""Readers for the catalogue: stored tables, tab-separated files and delivered lines."""
