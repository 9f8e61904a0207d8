"""Small test corpora. All texts, URLs and insults in them are synthetic."""

from random import Random

import pyarrow as pa
from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    None,
    "",
    "",
    " \t\n\x0b\x0c\r",
    " \t\n\x0b\x0c\r",
    "one",
    " ONE\n",
    "É",
    "é",
    "two words",
    "no break here \x00 nul \x1c",
    "日本語のテキスト 😀 é",
    "x" * 5_000,
    "again " * 300,
]

# Fragments that tokenizers treat specially: whitespace, contractions, combining marks, added tokens.
_TEXT_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u2003\u3000'.<1²aAsSéÉßİΣ日😀\u0301\u0338",
    *(
        "  ",
        "the",
        "'ll",
        "'re",
        "aaa",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "<|startoftext|>",
    ),
]
EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.sampled_from(_TEXT_FRAGMENTS) | st.characters(codec="utf-8")
).map("".join)


def random_text(rng: Random, n_words: int, vocabulary: int = 5_000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def apply_random_edits(rng: Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"e{rng.randrange(50)}"
    return " ".join(words)


def numbered(texts: list, seed: int = 0) -> dict:
    """Key the texts by random IDs, some negative and some too large to be exact as doubles."""
    ids = Random(seed).sample(range(-len(texts), 3 * len(texts)), len(texts))
    return {id_ + 2**60 * (id_ % 3 == 0): text for id_, text in zip(ids, texts)}


def make_documents(spark: SparkSession, texts: dict) -> DataFrame:
    columns = [
        pa.array(list(texts), pa.int64()),
        pa.array(list(texts.values()), pa.string()),
    ]
    return spark.createDataFrame(pa.table(columns, ["doc_id", "text"])).repartition(3)


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add columns whose names collide with an operator's internal columns or require quoting."""
    default_columns = ("row", "given", "result", "count", "col", "pos", "a.b")
    return df.withColumns(
        {name: F.lit("extra") for name in (*default_columns, *extra_columns)}
    )


def with_dirty_rows(docs_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add duplicate rows, duplicate IDs with null text, null IDs and conflicting columns."""
    null_text_df = docs_df.withColumn("text", F.lit(None).cast("string"))
    null_id_df = docs_df.withColumn("doc_id", F.lit(None).cast("long"))
    return with_conflicting_columns(
        docs_df.union(docs_df).union(null_text_df).union(null_id_df), *extra_columns
    )
