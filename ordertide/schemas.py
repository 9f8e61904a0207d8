"""Explicit schemas for all inputs and the metrics table. Schemas are never inferred.

All timestamps are timezone-naive UTC, so results do not depend on the session time zone.
"""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BYTES = BinaryType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()
TIME = TimestampNTZType()
AMOUNT = DecimalType(12, 2)
TOTAL = DecimalType(25, 2)


def columns(**types: DataType) -> StructType:
    """Build a schema with the given columns, in order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def extend_schema(schema: StructType, **types: DataType) -> StructType:
    """Return a copy of ``schema``, overriding existing column types and appending new columns."""
    return columns(**{field.name: field.dataType for field in schema} | types)


ORDER = columns(
    order_id=TEXT,
    event_time=TIME,
    product=TEXT,
    product_category=TEXT,
    continent=TEXT,
    amount=AMOUNT,
)
LANDED_ORDER = extend_schema(ORDER, received_at=TIME)

LOG_POSITION = ("topic", "record_partition", "record_offset")
LOG_RECORD = columns(
    topic=TEXT,
    record_partition=LONG,
    record_offset=LONG,
    record_time=TIME,
    time_type=INT,
    record_key=BYTES,
    record_value=BYTES,
)
OFFSET_COMMIT = columns(
    commit_id=LONG,
    consumer_group=TEXT,
    topic=TEXT,
    record_partition=LONG,
    next_offset=LONG,
    committed_at=TIME,
)

# Column names, types and limits of the metrics table. Two column names are misleading: VOLUME
# counts a row's orders across all continents, and PRODUCTS covers only the row's category.
WINDOW_SECONDS = 30
MAX_CATEGORY_LENGTH = 400
KEY = ("window_start", "product_category")
REVENUE = "revenue_per_window_per_category"
AVERAGE = "avg_order_value_per_category"
VOLUME = "order_volume_per_continent"
PRODUCTS = "unique_products_ordered_per_window"
MEASURES = (REVENUE, AVERAGE, VOLUME, PRODUCTS)
METRICS = columns(
    window_start=TIME,
    product_category=TEXT,
    revenue_per_window_per_category=DecimalType(15, 2),
    avg_order_value_per_category=DecimalType(10, 2),
    order_volume_per_continent=INT,
    unique_products_ordered_per_window=TEXT,
    loaded_at=TIME,
)

# Unvalidated metric rows use wider numeric types so overflowing values can be reported in full.
COMPUTED_METRICS = extend_schema(
    METRICS, **{REVENUE: TOTAL, AVERAGE: TOTAL, VOLUME: LONG}
)
STAGED_METRICS = extend_schema(
    StructType([*columns(row_id=LONG, load_id=LONG), *METRICS]),
    **{REVENUE: DecimalType(20, 4), AVERAGE: DecimalType(20, 4), VOLUME: LONG},
)

KEY_LOOKUP = columns(lookup_id=LONG, window_start=TIME, product_category=TEXT)
RANGE_LOOKUP = columns(
    request_id=LONG, product_category=TEXT, range_start=TIME, range_end=TIME
)
