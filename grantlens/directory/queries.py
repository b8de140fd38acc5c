"""Predefined jobs for the identity directory.

If no ``destination`` or ``folder`` is given, output is written to a new path in shared storage.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlens.directory.ingest import (
    GROUPS,
    SERVICE_PRINCIPALS,
    USERS,
    DirectoryListing,
    RecordKind,
)
from grantlens.directory.lookup import LookupRequest, batch_lookup_records
from grantlens.directory.pages import check_listing_completeness
from grantlens.directory.search import (
    DEFAULT_PAGE_SIZE,
    SearchFilter,
    search_directory,
    paginate,
)
from grantlens.directory.store import DirectoryStore
from grantlens.model import GROUP, SERVICE_PRINCIPAL, USER, WORKSPACE
from grantlens.plans.membership import get_account_groups
from grantlens.session import new_output_path
from grantlens.sinks.destinations import Destination, destination_or_default
from grantlens.sources import Data, Sources


def ingest_users(
    spark: SparkSession, data: Data, destination: Destination | None = None
) -> DataFrame:
    """Write one record per user from the raw pages."""
    return _ingest_table(
        spark, data, destination, USERS, "dir_users", DirectoryListing.users
    )


def ingest_service_principals(
    spark: SparkSession, data: Data, destination: Destination | None = None
) -> DataFrame:
    """Write one record per service principal from the raw pages."""
    table_name = "dir_service_principals"
    return _ingest_table(
        spark,
        data,
        destination,
        SERVICE_PRINCIPALS,
        table_name,
        DirectoryListing.service_principals,
    )


def ingest_groups(
    spark: SparkSession, data: Data, destination: Destination | None = None
) -> DataFrame:
    """Write one record per account group and workspace group from the raw pages."""
    return _ingest_table(
        spark, data, destination, GROUPS, "dir_groups", DirectoryListing.groups
    )


def ingest_group_members(
    spark: SparkSession, data: Data, destination: Destination | None = None
) -> DataFrame:
    """Write one record per group member entry from the raw pages, preserving its list position."""
    return _ingest_table(
        spark,
        data,
        destination,
        GROUPS,
        "dir_group_members",
        DirectoryListing.group_members,
    )


def validate_directory_listings(
    spark: SparkSession, data: Data, destination: Destination | None = None
) -> DataFrame:
    """Check that each paginated listing was captured from its first page to its last."""
    return check_listing_completeness(
        Sources.of(spark, data)["dir_pages"], destination_or_default(destination, spark)
    )


def sync_directory(
    spark: SparkSession, data: Data, folder: str | None = None
) -> DataFrame:
    """Merge the raw pages into a stored copy of the directory and return the outcome for each record."""
    sources = Sources.of(spark, data)
    store = DirectoryStore(spark, folder or new_output_path(spark, "directory"))
    store.load(sources)
    return store.sync(sources["dir_pages"])


def filter_directory(
    spark: SparkSession, data: Data, searches: Sequence[SearchFilter] | None = None
) -> DataFrame:
    """Return the records matching each search filter. Defaults to five example audit searches."""
    if searches is None:
        user_name = F.col("user_name")
        display_name = F.col("display_name")
        active = F.col("active")
        searches = [
            SearchFilter(USER, user_name.contains("@partner.")),
            SearchFilter(USER, user_name.startswith("b") & active),
            SearchFilter(SERVICE_PRINCIPAL, display_name.contains("loader") | ~active),
            SearchFilter(
                GROUP, (display_name == "admins") | display_name.startswith("finance-")
            ),
            SearchFilter(GROUP, display_name != "users", scope=WORKSPACE),
        ]
    return search_directory(Sources.of(spark, data), searches)


def list_users_sorted(
    spark: SparkSession,
    data: Data,
    attributes: Sequence[str] = ("id", "user_name", "display_name"),
    sort_by: str = "display_name",
    descending: bool = True,
    page_size: int = DEFAULT_PAGE_SIZE,
    excluded_attributes: Sequence[str] = (),
) -> DataFrame:
    """Return all users with the selected attributes, globally sorted and paginated."""
    users = Sources.of(spark, data)["dir_users"]
    return paginate(
        users, sort_by, descending, page_size, attributes, excluded_attributes
    )


def get_directory_records(
    spark: SparkSession, data: Data, requests: Sequence[LookupRequest] | None = None
) -> DataFrame:
    """Look up records by id in the raw pages. Defaults to four requests for the ids in the stored directory."""
    sources = Sources.of(spark, data)
    if requests is None:
        requests = [
            LookupRequest(
                USER, sources["dir_users"], attributes="userName,name.givenName,emails"
            ),
            LookupRequest(
                USER, sources["dir_users"], excluded_attributes="name,emails"
            ),
            LookupRequest(SERVICE_PRINCIPAL, sources["dir_service_principals"]),
            LookupRequest(GROUP, get_account_groups(sources)),
        ]
    return batch_lookup_records(DirectoryListing(sources["dir_pages"]), requests)


def _ingest_table(
    spark: SparkSession,
    data: Data,
    destination: Destination | None,
    kind: RecordKind,
    table_name: str,
    build_table: Callable[[DirectoryListing], DataFrame],
) -> DataFrame:
    listing = DirectoryListing(Sources.of(spark, data)["dir_pages"], (kind,))
    return listing.write(
        destination_or_default(destination, spark), {table_name: build_table(listing)}
    )[table_name]
