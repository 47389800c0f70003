"""Structured Streaming jobs: running totals, alerts, netting, dedup, upserts, validation, fact load."""
