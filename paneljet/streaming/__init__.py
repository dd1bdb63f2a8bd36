"""Incremental jobs: daily signals maintained from a stream, and a keyed panel upsert."""
