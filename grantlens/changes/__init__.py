"""Merge and replay the change logs for grants, owners and groups, and analyze their impact on access."""
