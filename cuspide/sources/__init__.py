"""Schemas, source reads, extract snapshots and warehouse storage."""
