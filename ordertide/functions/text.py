"""JSON serialization of product lists and normalization of category names."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Match a JSON array of strings. Possessive quantifiers ensure linear time and constant stack depth.
_SPACE = r"[ \t\r\n]*+"
_STRING = rf'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{{4}})*+"{_SPACE}'
_STRING_ARRAY = (
    rf"\A{_SPACE}\[{_SPACE}(?:{_STRING}(?:,{_SPACE}{_STRING})*+)?\]{_SPACE}\z"
)
_PLAIN_STRING = r'"[^"\\\x00-\x1f]*+"'
_PLAIN_ARRAY = rf"\A\[{_PLAIN_STRING}(?:,{_PLAIN_STRING})*+\]\z"


def products_to_json(products: Column | str) -> Column:
    """Serialize an array of distinct products as compact JSON, sorted by code point."""
    return F.to_json(F.sort_array(products))


def parse_product_list(text: Column | str) -> Column:
    """Parse ``text`` as a JSON array of strings, returning null for any other input.

    ``from_json`` alone would coerce numbers to strings and ignore trailing text. The common case,
    a compact array without escapes, takes a fast path that skips the JSON parser.
    """
    inner_text = F.substring(text, 3, F.length(text) - 4)
    return F.when(F.rlike(text, F.lit(_PLAIN_ARRAY)), F.split(inner_text, '","')).when(
        F.rlike(text, F.lit(_STRING_ARRAY)), F.from_json(text, "array<string>")
    )


def normalize_text(text: Column | str) -> Column:
    """Normalize ``text`` to NFC, lowercase and trim it, and collapse repeated spaces.

    Spark has no Unicode normalization, so that step uses a pandas UDF. Apply this to distinct values.
    """

    @F.pandas_udf("string")
    def normalize_nfc(values: pd.Series) -> pd.Series:
        return values.str.normalize("NFC")

    return F.regexp_replace(F.trim(F.lower(normalize_nfc(text))), " +", " ")
