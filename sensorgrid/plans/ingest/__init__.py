"""Ingestion jobs that clean each raw source and write it to a table."""
