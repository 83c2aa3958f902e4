"""Structured Streaming jobs over result deliveries: ingest, upsert, arrival counts, harmonize."""
