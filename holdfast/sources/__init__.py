"""Readers and writers for CSV deliveries, versioned tables, SQL databases and scratch storage."""
