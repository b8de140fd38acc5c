"""Structured Streaming jobs that process incoming grants, changes and directory pages."""
