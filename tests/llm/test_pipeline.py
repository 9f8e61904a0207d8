"""Test the corpus pipeline end to end, running each stage on the previous stage's output."""

from itertools import pairwise
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from ordertide.llm import queries
from ordertide.llm.tables import GOOD, POOR, TOXIC, read_table
from ordertide.scratch import materialize_as_parquet
from tests.llm.corpora import random_text, with_conflicting_columns
from tests.llm.test_quality import make_rated_text


def test_each_stage_drops_expected_documents_and_preserves_clean_ones(spark, tmp_path):
    rng = Random(1)
    grades = rng.choices([TOXIC, POOR, GOOD], [1, 1, 4], k=300)
    texts = {
        doc_id: make_rated_text(rng, grade, 120) for doc_id, grade in enumerate(grades)
    }
    clean_texts = {
        doc_id: text for doc_id, text in texts.items() if grades[doc_id] == GOOD
    }
    first, second, third, *_ = clean_texts.values()
    unique_line = random_text(rng, 50)
    unique_suffix = random_text(rng, 70)
    texts |= {
        400: make_rated_text(rng, TOXIC, 120),
        401: None,
        402: first,
        403: f"{first}\n{unique_line}",
        404: f"{second} extra",
        405: f"{' '.join(third.split()[:60])} {unique_suffix}",
    }
    rows = [*texts.items(), (405, texts[405]), (None, random_text(rng, 50))]
    documents = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": "en",
            "source": "web",
            "n_chars": len(text or ""),
        }
        for doc_id, text in rows
    ]
    labels = [
        {"doc_id": doc_id, "quality": int(grade != POOR), "toxic": int(grade == TOXIC)}
        for doc_id, grade in enumerate(grades)
    ]
    for name, records in (("documents", documents), ("labels", labels)):
        pq.write_table(pa.Table.from_pylist(records), tmp_path / f"{name}.parquet")

    docs_df = read_table(spark, tmp_path, "documents")
    snapshots = [dict(rows)]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize_as_parquet(
            stage(spark, with_conflicting_columns(docs_df, "keep", "spans"), tmp_path),
            name,
        )
        assert docs_df.columns == list(documents[0])
        assert docs_df.filter("n_chars != length(text)").isEmpty()
        snapshots.append(dict(docs_df.select("doc_id", "text").collect()))

    rejected_ids = {*range(len(grades)), 400, 401} - clean_texts.keys()
    assert [before.keys() - after.keys() for before, after in pairwise(snapshots)] == [
        rejected_ids,
        {402, None},
        {404},
        set(),
    ]
    assert snapshots[-1] == clean_texts | {403: unique_line, 405: unique_suffix}
    packed_df = corpus_pipeline.pack_sequences(spark, docs_df, tmp_path)
    assert sorted(row.doc_id for row in packed_df.collect()) == sorted(snapshots[-1])


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.archived_pages,
        queries.byte_pair_round_trip,
        queries.nearest_embeddings,
        queries.url_verdicts,
    ],
)
def test_queries_return_no_rows_for_empty_tables(spark, tmp_path, shop_data, query):
    for name in ("documents", "labels", "pages", "embeddings"):
        schema = pq.read_schema(f"{shop_data}/{name}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{name}.parquet")
    assert query(spark, str(tmp_path)).collect() == []
