"""Spark jobs that ingest, validate and analyse extracts from a national company registry."""

__version__ = "0.1.0"
