"""Scheduled jobs and their command-line interface."""
