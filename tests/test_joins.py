"""Test that a salted join matches a regular join regardless of input column names."""

import pytest

from ordertide.operators.joins import salted_join


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_preserves_columns_with_conflicting_or_dotted_names(spark, how):
    column_names = ["bucket", "ways", "salt", "_bucket", "_ways", "_salt", "`a.b`"]
    skewed_df = spark.range(60).selectExpr(
        "IF(id < 40, 0, id) key", *(f"id {name}" for name in column_names)
    )
    lookup_df = spark.range(50).selectExpr("id key", "-id value")

    salted_df = salted_join(skewed_df, lookup_df, ["key"], how)
    expected_df = skewed_df.join(lookup_df, "key", how)

    assert salted_df.columns == expected_df.columns
    assert sorted(salted_df.collect()) == sorted(expected_df.collect())
