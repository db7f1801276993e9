"""Structured Streaming jobs: landed files through load, staging and the fact
upsert, and running counts over raw rows as they arrive."""
