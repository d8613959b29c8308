"""Readers and writers for stored tables, API responses, CSV exports and catalogs."""
