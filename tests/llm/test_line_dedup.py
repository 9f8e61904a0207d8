"""Tests that suffix arrays are sorted and line deduplication removes only later occurrences."""

from itertools import pairwise
from os.path import commonprefix
from random import Random

from corpus_pipeline import drop_repeated_lines
from ordertide.llm import suffix_array
from ordertide.llm.line_dedup import remove_repeated_lines
from ordertide.llm.queries import repeated_lines
from ordertide.llm.suffix_array import build_suffix_array, find_longest_earlier_matches
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    numbered,
    random_text,
    with_dirty_rows,
)


def assert_array_matches_reference(spark, rows: list[tuple]) -> None:
    suffixes = {
        (doc_id, start + i): tuple(symbols[i:])
        for doc_id, start, symbols in rows
        for i in range(len(symbols))
    }
    schema = "doc_id long, start int, symbols array<long>"

    array = build_suffix_array(spark.createDataFrame(rows, schema))

    entries = array.entries.orderBy("rank").collect()
    sorted_suffixes = sorted(set(suffixes.values()))
    assert [
        suffixes[entry.doc_id, entry.position] for entry in entries
    ] == sorted_suffixes
    assert [e.lcp for e in entries] == [
        0,
        *(len(commonprefix(pair)) for pair in pairwise(sorted_suffixes)),
    ]
    match_lengths = {
        location: max(
            len(commonprefix([suffix, suffixes[other]])) * (other < location)
            for other in suffixes
        )
        for location, suffix in suffixes.items()
    }
    actual = sorted(find_longest_earlier_matches(array).collect())
    assert actual == sorted(
        (*location, length) for location, length in match_lengths.items() if length
    )


def test_computes_suffix_order_lcp_and_earlier_matches(spark, as_if_large, monkeypatch):
    monkeypatch.setattr("ordertide.llm.suffix_array._STRETCH_SHIFTS", (3, 34, 63))
    rng = Random(6)
    rows = [
        (doc_id, start, rng.choices(range(3), k=rng.randint(1, 7)))
        for doc_id in range(20)
        for start in (0, 7)
    ]
    assert_array_matches_reference(spark, rows)


def test_later_passes_process_only_long_repeats(spark, monkeypatch):
    row_counts = []
    original_with_following = suffix_array._with_following

    def record_row_count(suffixes_df, span):
        result_df = original_with_following(suffixes_df, span)
        row_counts.append(result_df.count())
        return result_df

    monkeypatch.setattr(suffix_array, "_with_following", record_row_count)
    repeats = [[0] * 20, [1, 2] * 8, [1, 2] * 8 + [3], [4, *[1, 2] * 7, 0]]
    unique_symbols = list(range(10, 400))

    assert_array_matches_reference(
        spark,
        [
            (doc_id, 0, symbols)
            for doc_id, symbols in enumerate([*repeats, unique_symbols])
        ],
    )

    assert len(row_counts) == 6 and max(row_counts[2:]) <= sum(map(len, repeats))


def test_handles_dirty_rows_and_short_lines(spark):
    rng = Random(7)
    boilerplate = random_text(rng, 10)
    long_text = random_text(rng, 100_000)
    short_lines = "\n".join(f"step {n} done" for n in range(4))
    texts = numbered([*EDGE_CASE_TEXTS, long_text, f"{long_text}\nmore"]) | {
        -104: f"{boilerplate}\nYes.\n{short_lines}",
        -103: f"mine\n{boilerplate}\nown\nYes.\n",
        -102: f"{short_lines}\nend",
        -101: "\n".join([boilerplate.upper()] * 4),
        -100: boilerplate,
    }
    result_df = remove_repeated_lines(
        with_dirty_rows(make_documents(spark, texts), "runs", "n_lines", "start")
    )

    rows = {row.doc_id: row for row in result_df.collect()}
    assert {
        doc_id: row.text for doc_id, row in rows.items()
    } == plain.deduplicate_lines(texts)
    assert [
        (rows[d].text, rows[d].n_lines, rows[d].runs) for d in range(-103, -99)
    ] == [
        ("mine\nown\n", 5, [(1, 1), (3, 1)]),
        ("end", 5, [(0, 4)]),
        (boilerplate.upper(), 4, [(1, 3)]),
        ("", 1, [(0, 1)]),
    ]
    assert rows[-101].n_removed_lines == 3 and rows[-101].start == "extra"


def test_keeps_only_first_occurrence_of_frequent_short_line(spark, tmp_path):
    # Synthetic test documents.
    texts = {n: f"top {n}\nAll rights reserved.\nend {n}" for n in range(300)}
    expected = {n: f"top {n}\nend {n}" for n in texts} | {0: texts[0]}
    texts |= {300: "a\n}\nb\n\nc\n \t\nd", 301: "e\n}\nf\n\ng\n \t\nh", 302: " \t"}
    expected |= {300: texts[300], 301: "e\nf\n\ng\n \t\nh", 302: " \t"}
    docs_df = make_documents(spark, texts).selectExpr(
        "*", "'en' lang", "'web' source", "len(text) n_chars"
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))

    for result_df in (
        repeated_lines(spark, tmp_path),
        drop_repeated_lines(spark, docs_df, tmp_path),
    ):
        assert dict(result_df.select("doc_id", "text").collect()) == expected


def test_respects_min_lines_and_min_chars(spark):
    rng = Random(8)
    lines = ["", "a", "bb", "cccc"]
    texts = numbered(
        ["\n".join(rng.choices(lines, k=rng.randrange(17))) for _ in range(60)]
    )
    result_df = remove_repeated_lines(
        make_documents(spark, texts), min_lines=4, min_chars=9
    )
    assert dict(
        result_df.select("doc_id", "text").collect()
    ) == plain.deduplicate_lines(texts, 4, 9)


def test_sample_documents_match_reference(spark, shop_data, sample_texts):
    result_df = repeated_lines(spark, shop_data).select("doc_id", "text")
    assert dict(result_df.collect()) == plain.deduplicate_lines(sample_texts)
