"""Readers and writers: source tables, delivered JSON files, JSON Lines, the table store."""
