"""Incremental loading of staged data collections as they arrive."""
