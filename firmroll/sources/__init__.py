"""Readers and writers for input tables, bronze files, archives, layers, reports and databases."""
