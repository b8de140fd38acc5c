"""Configuration for audit scope and group resolution."""

from collections.abc import Sequence
from dataclasses import dataclass

DEFAULT_MEMBER_LIMIT = 20

# Catalogs and schemas that the platform creates automatically.
BUILT_IN_CATALOGS = ("system", "samples")
BUILT_IN_SCHEMAS = ("information_schema",)


@dataclass(frozen=True)
class AuditOptions:
    """Options for an audit run.

    Attributes:
        workspace_id: The workspace whose default ``admins`` and ``users`` groups may be grantees.
            Required, because their grants would otherwise be silently omitted from the audit.
        catalogs: The exact catalogs to audit, whether or not they are listed. ``None`` means every
            listed catalog except ``ignored_catalogs``.
        ignored_schemas: Schemas to exclude from every catalog. If non-empty, null schemas are also excluded.
        lookup_workspace_groups: Disable for auditors without permission to view workspace groups; the
            default groups then resolve to no members.
        member_limit: Use only the first N member entries of each group. ``None`` means no limit.
    """

    workspace_id: int
    catalogs: Sequence[str] | None = None
    ignored_catalogs: Sequence[str] = BUILT_IN_CATALOGS
    ignored_schemas: Sequence[str] = BUILT_IN_SCHEMAS
    lookup_workspace_groups: bool = True
    member_limit: int | None = DEFAULT_MEMBER_LIMIT

    def __post_init__(self) -> None:
        if not str(self.workspace_id).isdecimal():
            raise ValueError(
                f"a numeric workspace id is required, got {self.workspace_id!r}"
            )
        if self.member_limit is not None and self.member_limit < 0:
            raise ValueError(
                f"the member limit cannot be negative, got {self.member_limit}"
            )
        for name in ("catalogs", "ignored_catalogs", "ignored_schemas"):
            if isinstance(getattr(self, name), str):
                raise TypeError(f"{name} takes a list of names, not one string")


# Default options for the built-in queries, using the example account's workspace.
EXAMPLE_OPTIONS = AuditOptions(workspace_id=7301946285510427)
