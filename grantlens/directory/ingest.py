"""Build directory tables from raw pages.

Listings overlap and repeat, so records are deduplicated by id, keeping the first occurrence.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlens.directory.pages import rejected, sightings
from grantlens.operators.ranking import top_n_per_group
from grantlens.operators.staging import checkpoint, run_concurrently
from grantlens.sinks import Destination
from grantlens.sources import Sources


@dataclass(frozen=True)
class RecordKind:
    """The API endpoints, quarantine table name and schema for one kind of record."""

    endpoints: tuple[str, ...]
    quarantine: str
    schema: str


USERS = RecordKind(
    ("account/Users",),
    "rejected_users",
    "id string, userName string, displayName string, active boolean,"
    " name struct<givenName: string, familyName: string>, emails array<struct<value: string>>",
)
SERVICE_PRINCIPALS = RecordKind(
    ("account/ServicePrincipals",),
    "rejected_service_principals",
    "id string, applicationId string, displayName string, active boolean",
)
GROUPS = RecordKind(
    ("account/Groups", "workspace/Groups"),
    "rejected_groups",
    "id string, displayName string, members array<struct<value: string, `$ref`: string>>",
)
ALL_KINDS = (USERS, SERVICE_PRINCIPALS, GROUPS)

_GROUP_SCOPE_EXPR = "substring_index(endpoint, '/', 1) AS group_scope"


class DirectoryListing:
    """Records of the given ``kinds``, parsed once from raw pages and reused for all output and quarantine tables."""

    def __init__(
        self, pages: DataFrame, kinds: tuple[RecordKind, ...] = ALL_KINDS
    ) -> None:
        def parse_records(kind: RecordKind) -> DataFrame:
            return checkpoint(
                sightings(
                    pages.filter(F.col("endpoint").isin(*kind.endpoints)), kind.schema
                )
            )

        self._spark = pages.sparkSession
        self._sighted = dict(
            zip(
                kinds,
                run_concurrently(
                    self._spark, *(partial(parse_records, kind) for kind in kinds)
                ),
            )
        )

    def users(self) -> DataFrame:
        """Return one row per user id."""
        return self._first(USERS).selectExpr(
            "id",
            "record.userName AS user_name",
            "record.displayName AS display_name",
            "record.active AS active",
            "record.name.givenName AS given_name",
            "record.name.familyName AS family_name",
            "coalesce(array_compact(record.emails.value), array()) AS emails",
            "page_id",
        )

    def service_principals(self) -> DataFrame:
        """Return one row per service principal id."""
        return self._first(SERVICE_PRINCIPALS).selectExpr(
            "id",
            "record.applicationId AS application_id",
            "record.displayName AS display_name",
            "record.active AS active",
            "page_id",
        )

    def groups(self) -> DataFrame:
        """Return one row per scope and group id."""
        return self._first(GROUPS).selectExpr(
            _GROUP_SCOPE_EXPR,
            "id",
            "record.displayName AS display_name",
            "bigint(coalesce(array_size(record.members), 0)) AS entry_count",
            "page_id",
        )

    def group_members(self) -> DataFrame:
        """Return one row per entry in each group's member list, with its zero-based ``ordinal``."""
        exploded_members = self._first(GROUPS).selectExpr(
            _GROUP_SCOPE_EXPR, "id", "posexplode(record.members) AS (place, member)"
        )
        return exploded_members.selectExpr(
            "group_scope",
            "id AS group_id",
            "bigint(place) AS ordinal",
            "member.`$ref` AS member_ref",
            "member.value AS member_value",
        )

    def tables(self) -> dict[str, DataFrame]:
        """Return all four tables, keyed by the name of the source table each can replace."""
        return {
            "dir_users": self.users(),
            "dir_service_principals": self.service_principals(),
            "dir_groups": self.groups(),
            "dir_group_members": self.group_members(),
        }

    def write(
        self, destination: Destination, tables: dict[str, DataFrame]
    ) -> dict[str, DataFrame]:
        """Overwrite ``tables`` and each kind's quarantine table of invalid pages and records, then read them back."""
        tables = tables | {
            kind.quarantine: rejected(df).distinct()
            for kind, df in self._sighted.items()
        }
        write_actions = (
            partial(destination.write, name, df) for name, df in tables.items()
        )
        return dict(zip(tables, run_concurrently(self._spark, *write_actions)))

    def _first(self, kind: RecordKind) -> DataFrame:
        valid_records = (
            self._sighted[kind]
            .filter("reason IS NULL")
            .selectExpr("*", "record.id AS id")
        )
        return top_n_per_group(
            valid_records, ["id", "endpoint"], ["page_id", "position"], 1, "sighting"
        )


def with_directory_from_pages(
    sources: Sources, quarantine: Destination | None = None
) -> Sources:
    """Return ``sources`` with the stored directory tables replaced by tables parsed from the raw pages."""
    listing = DirectoryListing(sources["dir_pages"])
    tables = listing.tables()
    actions = [partial(checkpoint, df) for df in tables.values()]
    if quarantine:
        actions.append(partial(listing.write, quarantine, {}))
    return sources.replacing(
        **dict(zip(tables, run_concurrently(sources.spark, *actions)))
    )
