"""Schema revisions of the metrics table.

Jobs and reports always use the first revision's column names. Each table's revision determines
its numeric limits and storage schema.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructType

from ordertide.schemas import (
    INT,
    LONG,
    METRICS,
    TEXT,
    TIME,
    VOLUME,
    WINDOW_SECONDS,
    columns,
)


@dataclass(frozen=True)
class Revision:
    """A table schema and its mapping from the first revision. Type changes are applied by casting."""

    name: str
    schema: StructType
    renamed: Mapping[str, str] = field(default_factory=dict)
    """Mapping from first-revision column names to this revision's names."""
    defaults: Mapping[str, object] = field(default_factory=dict)
    """Default values for added columns."""

    @property
    def limits(self) -> StructType:
        """The schema with the first revision's column names and this revision's data types."""
        return columns(
            **{name: self.schema[self.name_of(name)].dataType for name in METRICS.names}
        )

    def name_of(self, original_name: str) -> str:
        return self.renamed.get(original_name, original_name)

    def to_stored(self, df: DataFrame) -> DataFrame:
        """Apply this revision's column renames and defaults. Rows must already fit :attr:`limits`."""
        default_columns = {name: F.lit(value) for name, value in self.defaults.items()}
        return df.withColumnsRenamed(dict(self.renamed)).withColumns(default_columns)

    def from_stored(self, df: DataFrame) -> DataFrame:
        """Select stored columns under the names used by lookups and reports, without downcasting."""
        return df.select(*map(self.name_of, METRICS.names)).toDF(*METRICS.names)


FIRST_REVISION = Revision("1", METRICS)
SECOND_REVISION = Revision(
    "2",
    columns(
        window_start=TIME,
        product_category=TEXT,
        revenue_per_window_per_category=DecimalType(18, 2),
        avg_order_value_per_category=DecimalType(10, 2),
        order_volume=LONG,
        unique_products_ordered_per_window=TEXT,
        loaded_at=TIME,
        window_seconds=INT,
    ),
    renamed={VOLUME: "order_volume"},
    defaults={"window_seconds": WINDOW_SECONDS},
)
REVISIONS = {revision.name: revision for revision in (FIRST_REVISION, SECOND_REVISION)}
