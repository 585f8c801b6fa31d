"""Ingest CSV exports into the bronze layer: type casting, validation, upserts and change history."""
