"""Join a large, possibly skewed DataFrame to a lookup table with few rows per join key."""

from collections.abc import Sequence
from typing import Literal
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from ordertide.scratch import materialize

JoinKind = Literal["inner", "left", "left_semi", "left_anti"]

BROADCAST_LIMIT_SETTING = "spark.ordertide.broadcastLimitBytes"
_DEFAULT_BROADCAST_LIMIT = 32 * 2**20
_BYTES_PER_VALUE = 16
_KEY_BUCKETS = 2**16


def lookup_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: JoinKind = "inner"
) -> DataFrame:
    """Join to a lookup table without sending all rows of a skewed key to one task.

    The lookup is materialized and its size estimated. A small one is broadcast to avoid shuffling
    ``rows``; a larger one uses :func:`salted_join`.
    """
    lookup = materialize(lookup)
    join_fn = broadcast_join if fits_broadcast(lookup) else salted_join
    return join_fn(rows, lookup, on, how)


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated size of ``rows`` is within the session's broadcast limit."""
    limit = int(
        rows.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_LIMIT)
        )
    )
    row_bytes = sum(
        (_estimate_field_bytes(field) for field in rows.schema), F.lit(0).cast("long")
    )
    return (rows.agg(F.sum(row_bytes)).first()[0] or 0) <= limit


def broadcast_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: JoinKind = "inner"
) -> DataFrame:
    """Broadcast and join a lookup table that has already passed :func:`fits_broadcast`."""
    return rows.join(F.broadcast(lookup), list(on), how)


def salted_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: JoinKind = "inner"
) -> DataFrame:
    """Run a shuffle join that salts each skewed key in proportion to its share of the rows.

    Only the lookup rows of skewed keys are replicated. The salt comes from a row's input partition
    ID, which is stable across task retries and can separate even exact duplicates.
    """
    key_hash = F.pmod(
        F.xxhash64(*(F.col(name).cast("string") for name in on)), F.lit(_KEY_BUCKETS)
    )
    bucket, n_salts, salt = (
        f"{name}_{uuid4().hex[:8]}" for name in ("bucket", "ways", "salt")
    )
    skewed_buckets = _find_skewed_buckets(rows.select(key_hash.alias("bucket"))).toDF(
        bucket, n_salts
    )

    def with_salt_count(df: DataFrame) -> DataFrame:
        joined_df = broadcast_join(
            df.withColumn(bucket, key_hash), skewed_buckets, [bucket], "left"
        )
        return joined_df.fillna({n_salts: 1}).drop(bucket)

    salted_df = with_salt_count(rows).withColumn(
        salt, F.spark_partition_id() % F.col(n_salts)
    )
    replicated_df = with_salt_count(lookup).withColumn(
        salt, F.explode(F.sequence(F.lit(0), F.col(n_salts) - 1))
    )
    sort_merge_lookup = replicated_df.drop(n_salts).hint("merge")
    return salted_df.drop(n_salts).join(sort_merge_lookup, [*on, salt], how).drop(salt)


def _find_skewed_buckets(buckets: DataFrame) -> DataFrame:
    """Return the key buckets larger than an average shuffle partition, with their salt counts.

    The result has at most 65,536 rows of two numbers.
    """
    n_partitions = int(buckets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sizes = buckets.groupBy("bucket").count()
    row_fraction = F.col("count") / sizes.agg(F.sum("count")).scalar()
    salt_counts = sizes.select(
        "bucket", F.ceil(row_fraction * n_partitions).cast("int").alias("ways")
    )
    return materialize(salt_counts.filter(F.col("ways") > 1))


def _estimate_field_bytes(field: StructField) -> Column:
    value = F.col(field.name)
    if isinstance(field.dataType, ArrayType | MapType | StructType):
        value = F.to_json(value)
    elif not isinstance(field.dataType, StringType | BinaryType):
        return F.lit(_BYTES_PER_VALUE)
    return F.coalesce(F.octet_length(value), F.lit(0)) + _BYTES_PER_VALUE
