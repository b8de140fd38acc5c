"""Reports built on an audit: counts, findings, provenance, comparisons and access reviews."""
