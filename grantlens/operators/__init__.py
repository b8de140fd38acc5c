"""Generic distributed operators, independent of the privilege model."""
