"""Bulk lookup of directory records by id, returning only the requested attributes."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlens.directory.ingest import DirectoryListing
from grantlens.model import ACCOUNT, GROUP, SERVICE_PRINCIPAL, USER
from grantlens.operators.joins import union_all

_RESULT_COLUMN_TYPES = {
    "record_name": "string",
    "display_name": "string",
    "active": "boolean",
    "given_name": "string",
    "family_name": "string",
    "emails": "array<string>",
    "entry_count": "bigint",
}

# For each record type, map each result column to its (directory attribute, ingested column).
_COMMON_ATTRIBUTES = {
    "display_name": ("displayName", "display_name"),
    "active": ("active", "active"),
}
_ATTRIBUTES = {
    USER: {
        **_COMMON_ATTRIBUTES,
        "record_name": ("userName", "user_name"),
        "given_name": ("name.givenName", "given_name"),
        "family_name": ("name.familyName", "family_name"),
        "emails": ("emails.value", "emails"),
    },
    SERVICE_PRINCIPAL: {
        **_COMMON_ATTRIBUTES,
        "record_name": ("applicationId", "application_id"),
    },
    GROUP: {
        "record_name": ("displayName", "display_name"),
        "display_name": ("displayName", "display_name"),
        "entry_count": ("members", "entry_count"),
    },
}


@dataclass(frozen=True, eq=False)
class LookupRequest:
    """A request for records of one type, matched on the ``id`` column of ``ids``. ``scope`` applies to groups only.

    ``attributes`` (all by default) and ``excluded_attributes`` are comma-separated, case-insensitive directory
    attribute names. A parent attribute such as ``name`` also matches its sub-attributes.
    """

    record_type: str
    ids: DataFrame
    attributes: str | None = None
    excluded_attributes: str = ""
    scope: str = ACCOUNT

    def __post_init__(self) -> None:
        if self.record_type not in _ATTRIBUTES:
            raise ValueError(
                f"a record type is one of {list(_ATTRIBUTES)}, got {self.record_type!r}"
            )

    def asks_for(self, attribute: str) -> bool:
        """Return whether the result should include ``attribute``."""

        def matches_any(names: str) -> bool:
            return any(
                f"{attribute}.".lower().startswith(f"{name.strip()}.".lower())
                for name in names.split(",")
            )

        return (
            self.attributes is None or matches_any(self.attributes)
        ) and not matches_any(self.excluded_attributes)


def lookup_records(listing: DirectoryListing, request: LookupRequest) -> DataFrame:
    """Return one row per requested id, with a ``found`` flag. Missing or unrequested attributes are null."""
    if request.record_type == GROUP:
        records = listing.groups().filter(F.col("group_scope") == request.scope)
    else:
        records = (
            listing.users()
            if request.record_type == USER
            else listing.service_principals()
        )
    attribute_map = _ATTRIBUTES[request.record_type]
    selected_columns = {
        name: column
        for name, (attribute, column) in attribute_map.items()
        if request.asks_for(attribute)
    }
    select_exprs = (
        f"CAST({selected_columns.get(name, 'NULL')} AS {data_type}) AS {name}"
        for name, data_type in _RESULT_COLUMN_TYPES.items()
    )
    joined_df = request.ids.select("id").distinct().join(records, "id", "left")
    return joined_df.selectExpr("id", "page_id IS NOT NULL AS found", *select_exprs)


def batch_lookup_records(
    listing: DirectoryListing, requests: Sequence[LookupRequest]
) -> DataFrame:
    """Union the ``lookup_records`` results of all requests, tagging each with a one-based ``request_no``."""
    if not requests:
        raise ValueError("give at least one request")
    return union_all(
        lookup_records(listing, request).selectExpr(f"{request_no} AS request_no", "*")
        for request_no, request in enumerate(requests, 1)
    )
