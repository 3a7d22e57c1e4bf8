"""Readers and writers for typed tables, persisted datasets, backup slots, databases and copies."""
