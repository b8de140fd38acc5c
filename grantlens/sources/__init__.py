"""Source tables for an audit: catalog objects, grants, the identity directory and their logs."""

from grantlens.sources.schemas import SCHEMAS, SourceSchemaError
from grantlens.sources.tables import Data, Sources

__all__ = ["SCHEMAS", "Data", "SourceSchemaError", "Sources"]
