"""Schemas, extract readers, CSV ingest and layer storage."""
