"""Readers and writers for the star schema, feeds, CSV exports, databases and merged tables."""
