"""Readers and writers for text, CSV and JSON files, catalog tables, versioned snapshots and databases."""
