"""Reusable DataFrame operators: counting, ranking, sketches, graphs and similarity."""
