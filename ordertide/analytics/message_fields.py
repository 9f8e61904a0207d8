"""Profile the fields and JSON types that producers send, to detect schema drift."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordertide.functions.clock import to_utc_date
from ordertide.operators.joins import lookup_join
from ordertide.operators.parsing import with_parsed_column
from ordertide.scratch import materialize

# Maps the SQL type of a parsed value to its JSON type. Unlisted types are numbers.
_JSON_TYPES = {
    "VOID": "null",
    "STRING": "string",
    "BOOLEAN": "boolean",
    "OBJECT": "object",
    "ARRAY": "array",
}


def detect_schema_drift(records: DataFrame) -> DataFrame:
    """Count messages per date, top-level field and JSON type.

    Each row also has the date's total message count and when the field was first seen with that
    type. A message is any record whose value is a JSON object in valid UTF-8, whether or not it is
    an order. Each message is parsed once, and only counts are shuffled.
    """
    text = F.try_validate_utf8(F.col("record_value").cast("string"))
    field_map = F.try_variant_get(F.try_parse_json(text), "$", "map<string, variant>")
    fields_df = (
        with_parsed_column(
            records.select("record_time", "record_value"), "members", field_map
        )
        .filter(F.col("members").isNotNull())
        .select(
            "record_time",
            F.posexplode_outer("members").alias("place", "field_name", "value"),
        )
    )
    counts_df = materialize(
        fields_df.groupBy(
            to_utc_date("record_time").alias("record_date"),
            "field_name",
            _json_type(F.col("value")).alias("json_type"),
        ).agg(
            F.count("*").alias("message_count"),
            F.count_if(F.coalesce("place", F.lit(0)) == 0).alias("first_fields"),
            F.min("record_time").alias("first_seen"),
        )
    )
    daily_totals_df = counts_df.groupBy("record_date").agg(
        F.sum("first_fields").alias("day_messages")
    )
    first_seen = F.min("first_seen").over(Window.partitionBy("field_name", "json_type"))
    return lookup_join(
        counts_df.filter(F.col("field_name").isNotNull()),
        daily_totals_df,
        ["record_date"],
    ).select(
        "record_date",
        "field_name",
        "json_type",
        "message_count",
        "day_messages",
        first_seen.alias("first_seen"),
    )


def _json_type(value: Column) -> Column:
    type_mapping = F.map_from_arrays(
        F.lit(list(_JSON_TYPES)), F.lit(list(_JSON_TYPES.values()))
    )
    sql_type = F.substring_index(
        F.coalesce(F.schema_of_variant(value), F.lit("VOID")), "<", 1
    )
    return F.coalesce(F.try_element_at(type_mapping, sql_type), F.lit("number"))
