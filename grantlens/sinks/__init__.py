"""Output sinks: catalog tables, Parquet directories, incrementally updated tables, and CSV files."""

from grantlens.sinks.batches import AppendTable, KeyedTable
from grantlens.sinks.destinations import (
    Destination,
    FolderDestination,
    SchemaDestination,
)

__all__ = [
    "AppendTable",
    "Destination",
    "FolderDestination",
    "KeyedTable",
    "SchemaDestination",
]
