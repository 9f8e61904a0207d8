"""Tests that window-level product lists are stored once per window rather than once per row."""

import json
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from ordertide.functions.clock import time_literal
from ordertide.operators.metrics import compute_metrics
from ordertide.schemas import AMOUNT, KEY, PRODUCTS
from tests.builders import time_at, values

NUM_CATEGORIES = 20


def make_high_cardinality_orders(spark, sizes):
    """Generate orders for ``sizes[n]`` distinct products in window ``n``, with hashes as names."""
    windows_df = spark.range(1).select(F.posexplode(F.lit(sizes)).alias("n", "size"))
    orders_df = windows_df.withColumn(
        "id", F.explode(F.sequence(F.lit(0), F.col("size") - 1))
    )
    return orders_df.select(
        F.timestamp_add("HOUR", 5 * F.col("n"), time_literal(time_at(0))).alias(
            "window_start"
        ),
        (F.col("id") % NUM_CATEGORIES).cast("string").alias("product_category"),
        F.sha2(F.concat_ws("-", "n", "id"), 256).alias("product"),
        F.lit(1).cast(AMOUNT).alias("amount"),
    )


def expected_rows(sizes):
    rows = []
    for n, size in enumerate(sizes):
        products = sorted(sha256(f"{n}-{k}".encode()).hexdigest() for k in range(size))
        products_json = json.dumps(products, separators=(",", ":"))
        rows += [
            (time_at(18_000 * n), str(k), products_json)
            for k in range(min(size, NUM_CATEGORIES))
        ]
    return sorted(rows)


@pytest.mark.parametrize(
    ("dictionary_bytes", "sizes"),
    [(None, [1_500] * 12 + [15_000, 1, 1_500]), (2**18, [1_500] * 8)],
)
def test_parquet_stores_product_list_once_per_window(
    spark, setting, tmp_path, dictionary_bytes, sizes
):
    setting("spark.sql.shuffle.partitions", 1)
    if dictionary_bytes:
        setting("parquet.dictionary.page.size", dictionary_bytes)
    folder = tmp_path / "metrics"
    expected = expected_rows(sizes)

    compute_metrics(
        make_high_cardinality_orders(spark, sizes), time_at(0), "window"
    ).write.parquet(str(folder))

    bytes_written = sum(file.stat().st_size for file in folder.glob("*.parquet"))
    assert bytes_written < 1.2 * sum(
        map(len, {products_json for *_, products_json in expected})
    )
    assert values(spark.read.parquet(str(folder)), *KEY, PRODUCTS) == expected
