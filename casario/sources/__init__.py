"""Readers and writers for input tables, CSV, delivered files and persisted results."""
