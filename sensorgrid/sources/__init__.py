"""Readers and parsers for raw sources, and storage for job outputs."""
