"""The data model: tables, column types and constraints enforced at load time.

Parquet does not enforce constraints, so they are declared here as metadata. Readers, loaders and
audits are all driven by these specs.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from enum import StrEnum
from typing import NewType

SECONDS_PER_DAY = 86_400

# Seconds since midnight.
TimeOfDay = NewType("TimeOfDay", int)

# Badge swipe states.
ENTRY = 1
EXIT = 2

# Review and autograder event states.
STAGE_STATES = ("Start", "Success", "Failure")

# Sentinel used in exports for a task with no prerequisite.
NO_PARENT = "None"


class FieldKind(StrEnum):
    """The logical type that determines how a field is serialized as text."""

    TEXT = "string"
    INT = "int"
    BIGINT = "bigint"
    DATE = "date"
    TIME = "time"


@dataclass(frozen=True)
class Field:
    """A column definition.

    ``parent`` is the table it references as a foreign key, ``default`` is used when the column is
    missing from the input, and ``null_word`` is a sentinel string for null. ``stored_as`` overrides
    the Spark type implied by ``kind``.
    """

    name: str
    kind: FieldKind = FieldKind.TEXT
    nullable: bool = False
    parent: str | None = None
    default: str | None = None
    null_word: str | None = None
    stored_as: str | None = None

    @property
    def spark_type(self) -> str:
        return self.stored_as or self.kind.value


@dataclass(frozen=True)
class TableSpec:
    """A table definition. The first field is the primary key.

    ``forbidden`` maps rule names to SQL predicates that match invalid rows, with fields in braces.
    In a warehouse, ``by_day`` is the date partition column and ``by_hash`` is the key used to
    hash-cluster the table for lookups.
    """

    name: str
    fields: tuple[Field, ...]
    forbidden: Mapping[str, str] = field(default_factory=dict)
    by_day: str | None = None
    by_hash: tuple[str, ...] = ()

    @property
    def key(self) -> Field:
        return self.fields[0]

    @property
    def columns(self) -> list[str]:
        return [column.name for column in self.fields]

    @property
    def name_columns(self) -> list[str]:
        """The columns that contain peer nicknames."""
        if self.name == "peers":
            return [self.key.name]
        return [column.name for column in self.fields if column.parent == "peers"]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{column.name} {column.spark_type}" for column in self.fields)

    @property
    def file_name(self) -> str:
        return f"{self.name}.csv"

    def without_references(self) -> "TableSpec":
        return replace(
            self, fields=tuple(replace(column, parent=None) for column in self.fields)
        )


_ID = Field("id", FieldKind.BIGINT)
_CHECK = Field("check_id", FieldKind.BIGINT, parent="checks")
_STAGE_STATE = Field("state", nullable=True, default="Start")
_TIME = Field("time_s", FieldKind.TIME, stored_as="int")
_STAGE_RULES = {"unknown_state": f"{{state}} NOT IN {STAGE_STATES}"}


def _index_by_name(*specs: TableSpec) -> dict[str, TableSpec]:
    return {spec.name: spec for spec in specs}


# In dependency order: parent tables precede the tables that reference them.
STORED_TABLES = _index_by_name(
    TableSpec(
        "peers",
        (Field("nickname"), Field("birthday", FieldKind.DATE)),
        by_hash=("nickname",),
    ),
    TableSpec(
        "tasks",
        (
            Field("title"),
            Field("parent_task", nullable=True, null_word=NO_PARENT),
            Field("max_xp", FieldKind.INT),
        ),
    ),
    TableSpec(
        "checks",
        (
            _ID,
            Field("peer", parent="peers"),
            Field("task", parent="tasks"),
            Field("check_date", FieldKind.DATE),
        ),
    ),
    TableSpec(
        "p2p",
        (_ID, _CHECK, Field("checking_peer", parent="peers"), _STAGE_STATE, _TIME),
        _STAGE_RULES,
    ),
    TableSpec("autograder", (_ID, _CHECK, _STAGE_STATE, _TIME), _STAGE_RULES),
    TableSpec(
        "transferred_points",
        (
            _ID,
            Field("checking_peer", parent="peers"),
            Field("checked_peer", parent="peers"),
            # Ingested as int but stored as bigint because payments accumulate.
            Field("points_amount", FieldKind.INT, nullable=True, stored_as="bigint"),
        ),
        {
            "points_not_positive": "{points_amount} <= 0",
            "self_payment": "{checked_peer} = {checking_peer}",
        },
        by_hash=("checking_peer", "checked_peer"),
    ),
    TableSpec(
        "friends", (_ID, Field("peer1", parent="peers"), Field("peer2", parent="peers"))
    ),
    TableSpec(
        "recommendations",
        (
            _ID,
            Field("peer", parent="peers"),
            Field("recommended_peer", nullable=True, parent="peers"),
        ),
        {"self_recommendation": "{recommended_peer} = {peer}"},
    ),
    TableSpec("xp", (_ID, _CHECK, Field("xp_amount", FieldKind.INT))),
    TableSpec(
        "time_tracking",
        (
            _ID,
            Field("peer", parent="peers"),
            Field("visit_date", FieldKind.DATE),
            _TIME,
            Field("state", FieldKind.INT),
        ),
        {"badge_state": f"{{state}} NOT IN ({ENTRY}, {EXIT})"},
        by_day="visit_date",
    ),
)

# The two files of a database catalog export.
CATALOG_FILES = _index_by_name(
    TableSpec(
        "routines",
        (
            Field("specific_name"),
            Field("routine_schema", nullable=True),
            Field("routine_name", nullable=True),
            Field("routine_type", nullable=True),
            Field("returns_set", nullable=True),
            Field("definition", nullable=True),
        ),
    ),
    TableSpec(
        "parameters",
        (
            Field("specific_name"),
            Field("ordinal", FieldKind.INT),
            Field("parameter_name", nullable=True),
            Field("parameter_mode", nullable=True),
            Field("data_type", nullable=True),
        ),
    ),
)

# Unvalidated inputs: requests to record review events, and raw lines of delivered CSV files.
FEEDS = {
    "review_calls": (
        "seq bigint, stage string, checked_peer string, checking_peer string, task string, "
        "state string, call_date date, time_s int"
    ),
    "csv_lines": (
        "line_id bigint, delivery_id bigint, file_name string, line_no bigint, line_text string"
    ),
}

SCHEMAS = {name: spec.ddl for name, spec in STORED_TABLES.items()} | FEEDS


def stored_table(name: str) -> TableSpec:
    """Return the spec of a stored table."""
    if name not in STORED_TABLES:
        raise ValueError(
            f"unknown table {name!r}; expected one of {', '.join(STORED_TABLES)}"
        )
    return STORED_TABLES[name]
