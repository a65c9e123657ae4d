"""End-to-end jobs: input tables in, tables and text outputs written, result returned."""
