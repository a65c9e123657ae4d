"""Sinks: text records, word=count reports, per-batch persistence and audits."""
