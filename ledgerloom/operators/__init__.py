"""Reusable DataFrame operators: flattening, keyed upsert, integrity, graph rounds."""
