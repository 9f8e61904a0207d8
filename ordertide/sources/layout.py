"""Table metadata: the storage layout and the subfolders that make up each snapshot."""

from collections.abc import Collection
from dataclasses import dataclass, field, replace

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordertide.schemas import extend_schema

SubfoldersByDay = dict[str, list[str]]


@dataclass(frozen=True)
class Layout:
    """A table's schema, key, partitioning and sort order.

    Rows are partitioned by the date of ``time_column``, so time-range reads can prune partitions.
    A given key must always have the same timestamp. Each day's files are range-partitioned by
    ``sort_by``, so filters on those columns can skip data using Parquet statistics. If ``sort_by``
    is empty, ``rebalance`` evens out file sizes at the cost of a shuffle.
    """

    schema: StructType
    time_column: str
    key: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    rebalance: bool = True
    revision: str = "1"

    @classmethod
    def keyed(cls, schema: StructType, key: tuple[str, ...]) -> "Layout":
        """Build a layout partitioned by the key's leading time column and sorted by the rest."""
        time_column, *other_key_columns = key
        nullable_schema = extend_schema(schema.toNullable())
        return cls(
            nullable_schema, time_column, key, sort_by=(*other_key_columns, time_column)
        )

    def day(self) -> Column:
        """Return a row's ``day`` partition value: an ISO date, or ``undated``."""
        return F.expr(f"coalesce(string(date({self.time_column})), 'undated')")


@dataclass(frozen=True)
class Snapshot:
    """A table's state after a commit: its subfolders and the last batch applied per stream.

    A day's ``writes`` are unioned. Its ``patches`` override those rows and earlier patches by key.
    """

    layout: Layout
    writes: SubfoldersByDay = field(default_factory=dict)
    patches: SubfoldersByDay = field(default_factory=dict)
    last_batches: dict[str, int] = field(default_factory=dict)

    @classmethod
    def from_json(cls, data: dict) -> "Snapshot":
        layout = data["layout"]
        layout |= {name: tuple(layout[name]) for name in ("key", "sort_by")}
        layout |= {"schema": StructType.fromJson(layout["schema"])}
        return cls(**data | {"layout": Layout(**layout)})

    def to_json(self) -> dict:
        layout = vars(self.layout) | {"schema": self.layout.schema.jsonValue()}
        return vars(self) | {"layout": layout}

    def subfolders(self, days: Collection[str]) -> list[str]:
        """Return all write and patch subfolders for the given days."""
        return list_subfolders(self.writes, days) + list_subfolders(self.patches, days)

    def without(self, excluded: Collection[str]) -> "Snapshot":
        def drop_excluded(by_day: SubfoldersByDay) -> SubfoldersByDay:
            active = {
                day: [n for n in names if n not in excluded]
                for day, names in by_day.items()
            }
            return {day: names for day, names in active.items() if names}

        return replace(
            self, writes=drop_excluded(self.writes), patches=drop_excluded(self.patches)
        )

    def adding(self, subfolder_by_day: dict[str, str], is_patch: bool) -> "Snapshot":
        """Return a snapshot with the given subfolders added.

        A day's first subfolder is always a write, as it has nothing to override. Once a day has a
        patch, later subfolders must also be patches so that they take precedence.
        """
        writes = dict(self.writes)
        patches = dict(self.patches)
        for day, subfolder in subfolder_by_day.items():
            target = (
                patches if day in patches or (is_patch and day in writes) else writes
            )
            target[day] = [*target.get(day, ()), subfolder]
        return replace(self, writes=writes, patches=patches)


def list_subfolders(by_day: SubfoldersByDay, days: Collection[str]) -> list[str]:
    return [subfolder for day in sorted(days) for subfolder in by_day.get(day, ())]
