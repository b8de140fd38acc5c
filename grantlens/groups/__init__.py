"""Analysis of directory groups: member entries, nesting and membership overlap."""
