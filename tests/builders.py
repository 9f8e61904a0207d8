"""Helpers for building test rows, DataFrames and datasets."""

import json
from collections.abc import Iterable
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ordertide.schemas import AVERAGE, METRICS, ORDER, PRODUCTS, REVENUE, VOLUME
from ordertide.sources.dataset import TABLES

START = datetime(2024, 3, 10)


def time_at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after :data:`START`."""
    return START + timedelta(seconds=seconds)


def order(seconds: float = 0, amount: str | None = "1.00", **fields) -> dict:
    """Build a landed order. ``received_at`` defaults to the time the order was placed."""
    return {
        "order_id": f"o-{seconds}",
        "event_time": time_at(seconds),
        "product": "pen",
        "product_category": "A",
        "continent": "Asia",
        "amount": amount and Decimal(amount),
        "received_at": time_at(seconds),
    } | fields


def make_message(order_row: dict) -> bytes:
    """Serialize an order to the JSON payload a producer would send."""
    string_fields = {name: order_row[name] for name in ORDER.names if name != "amount"}
    amount = "null" if order_row["amount"] is None else order_row["amount"]
    return f'{json.dumps(string_fields, default=datetime.isoformat)[:-1]}, "amount": {amount}}}'.encode()


def make_record(offset: int, value: dict | bytes | None, **fields) -> dict:
    """Build a log record whose value is a serialized order or the given raw bytes."""
    return {
        "topic": "orders",
        "record_partition": 0,
        "record_offset": offset,
        "record_time": time_at(0),
        "time_type": 0,
        "record_key": None,
        "record_value": make_message(value) if isinstance(value, dict) else value,
    } | fields


def make_metric(
    seconds: float = 0, category: str | None = "A", revenue: str = "1.00", **fields
) -> dict:
    """Build a metric row for a single order."""
    return {
        "window_start": time_at(seconds),
        "product_category": category,
        REVENUE: Decimal(revenue),
        AVERAGE: Decimal("1.00"),
        VOLUME: 1,
        PRODUCTS: '["pen"]',
        "loaded_at": None,
    } | fields


def make_staged_rows(*loads: Iterable[dict]) -> list[dict]:
    """Flatten metric loads into staged rows, with sequential load and row IDs starting at 1."""
    rows = [
        row | {"load_id": load_id}
        for load_id, load in enumerate(loads, 1)
        for row in load
    ]
    return [row | {"row_id": row_id} for row_id, row in enumerate(rows, 1)]


def make_arrow_table(schema: StructType, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(spark: SparkSession, schema: StructType, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def generate_metrics(spark: SparkSession, windows: int, categories: int) -> DataFrame:
    """Generate one metric row per window (from :data:`START`) and category ("0", "1", ...)."""
    df = spark.range(windows * categories).selectExpr(
        f"TIMESTAMP_NTZ '{START}' + INTERVAL 30 SECONDS * (id div {categories})",
        f"string(id % {categories})",
        *("1.00", "1.00", "1", """'["pen"]'""", "CAST(NULL AS TIMESTAMP_NTZ)"),
    )
    return df.toDF(*METRICS.names).to(METRICS)


def add_parquet_file(folder: Path, schema: StructType, rows: Iterable[dict]) -> str:
    """Write the rows to a new Parquet file in ``folder`` and return the folder path."""
    folder.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(schema, rows),
        folder / f"{len(list(folder.iterdir()))}.parquet",
    )
    return str(folder)


def write_dataset(folder: Path, **tables: list[dict]) -> str:
    """Write one Parquet file per dataset table. Omitted tables are written empty."""
    for name, schema in TABLES.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def read_orders(data_dir: str) -> list[dict]:
    """Read a dataset's landed orders, excluding rows that contain nulls."""
    return [
        row for row in read_rows(data_dir, "order_events") if None not in row.values()
    ]


def values(df: DataFrame, *columns: str) -> list:
    """Collect columns of a small DataFrame as sorted tuples, or scalars if one column is named."""
    rows = sorted(
        map(tuple, df.select(*columns or ["*"]).collect()), key=_nulls_first_key
    )
    return [value for (value,) in rows] if len(columns) == 1 else rows


def _nulls_first_key(row: tuple) -> list:
    return [(value is not None, value) for value in row]
