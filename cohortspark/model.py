"""Dataset schema definitions: tables, their relationships and the assets that define snapshot contents."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INTEGER = LongType()
FLOAT = DoubleType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampType()
# The id of a file in the catalog.
FILE_REF = StringType()

# Every search document has these two fields: the id of its root row and the snapshots that contain it.
SYSTEM_FIELDS = ("root_id", "snapshot_ids")

# Valid table, column and snapshot names. A leading underscore is reserved for the library's internal names.
NAME_PATTERN = r"[A-Za-z0-9][A-Za-z0-9_]{0,62}"


def array_of(element_type: DataType) -> ArrayType:
    return ArrayType(element_type)


@dataclass(frozen=True)
class Table:
    """A table schema of ordered, nullable, typed columns. Upserts require a primary key."""

    name: str
    columns: Mapping[str, DataType]
    primary_key: Sequence[str] = ()

    def __post_init__(self) -> None:
        for name in (self.name, *self.columns):
            if not re.fullmatch(NAME_PATTERN, name):
                raise ValueError(
                    f"{name!r} is not 1 to 63 letters, digits and inner underscores"
                )
        if len({name.lower() for name in self.columns}) < len(self.columns):
            raise ValueError(
                f"table {self.name} has column names that differ only in case"
            )
        if missing_columns := set(self.primary_key) - set(self.columns):
            raise ValueError(
                f"table {self.name} lacks the key columns {sorted(missing_columns)}"
            )

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(name, datatype) for name, datatype in self.columns.items()]
        )


@dataclass(frozen=True)
class Relationship:
    """A join between two tables, matching rows whose join columns share a value. Either column may be an array."""

    from_table: str
    from_column: str
    to_table: str
    to_column: str

    def reversed(self) -> "Relationship":
        return Relationship(
            self.to_table, self.to_column, self.from_table, self.from_column
        )


@dataclass(frozen=True)
class Asset:
    """The contents of a snapshot: root rows and the rows reachable through the ``follow`` relationships.

    Relationships are traversed outward from the root, regardless of their declared direction, and must form a
    tree. ``columns`` lists the columns to select per table; a table with no entry keeps all its columns.
    """

    name: str
    root_table: str
    root_column: str
    follow: Sequence[Relationship] = ()
    columns: Mapping[str, Sequence[str]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        reachable = {self.root_table, *(hop.to_table for hop in self.hops())}
        if unreachable := set(self.columns) - reachable:
            raise ValueError(
                f"asset {self.name} lists columns of tables it does not reach: {sorted(unreachable)}"
            )

    def hops(self) -> list[Relationship]:
        """Return the relationships directed away from the root, in topological order (parents first)."""
        visited = {self.root_table}
        hops = []
        pending = list(self.follow)
        while pending:
            edge = next(
                (
                    edge
                    for edge in pending
                    if {edge.from_table, edge.to_table} & visited
                ),
                None,
            )
            if edge is None:
                raise ValueError(
                    f"asset {self.name} has no path from its root to {pending[0].from_table}"
                )
            pending.remove(edge)
            hop = edge if edge.from_table in visited else edge.reversed()
            if hop.to_table in visited:
                raise ValueError(f"asset {self.name} has two paths to {hop.to_table}")
            visited.add(hop.to_table)
            hops.append(hop)
        return hops
