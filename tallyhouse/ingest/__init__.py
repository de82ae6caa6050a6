"""Ingest delivered files and landed rows into the base tables, and audit the resulting changes."""
