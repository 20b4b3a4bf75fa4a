"""Readers and writers for input tables, stored tables, raw files, CSV, JSON and SQL databases."""
