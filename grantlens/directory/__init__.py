"""Ingest raw identity directory pages, keep a stored copy in sync, and search it."""
