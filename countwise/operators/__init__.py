"""Operators: relational steps, keyed counts, replay merges, lookups and topic reports."""
