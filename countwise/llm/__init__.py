"""Preparing text corpora for language-model training.

Operators over a table of documents: token counts, source mixing, exact and
near-duplicate detection, shared passages, repeated lines, periodic text, toxicity,
license notices, language, benchmark leaks, leaked secrets, and a tree of conversation
beginnings. Each module holds one operator; functions take DataFrames, and ``run_*``
functions take the session and the folder of tables.
"""
