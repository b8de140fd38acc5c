"""Core audit logic: selecting in-scope grants, resolving grantees to principals, and computing effective access."""
