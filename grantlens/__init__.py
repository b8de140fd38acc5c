"""Compute effective read and write access to each table in a data catalog with PySpark."""

from grantlens.options import AuditOptions
from grantlens.plans.audit import Audit
from grantlens.plans.resolution import SuppliedMaps
from grantlens.sources import Sources

__all__ = ["Audit", "AuditOptions", "Sources", "SuppliedMaps"]
