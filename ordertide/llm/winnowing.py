"""Column functions for document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Each ``k``-gram of words gets a Karp-Rabin hash. The minimum of every ``window`` consecutive hashes
is selected with its position, taking the rightmost on a tie. Two texts that share ``k + window - 1``
consecutive words are therefore guaranteed to share a hash, and the positions locate the match.

The hashes equal those of the rolling hash recurrence. SQL has no prefix scan over an array, so they
are built by combining the hashes of shorter spans instead, in a logarithmic number of passes.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MODULUS = 2**31 - 1
BASE = 1_000_003

_MAX_POSITION = 2**31 - 1


def winnow(text: Column | str, k: int = 5, window: int = 4) -> Column:
    """Return a text's fingerprint as an ordered array of ``hash`` and zero-based word ``position``.

    Case and whitespace between words are ignored. A text with fewer than ``k`` words has one hash,
    and one with fewer than ``window`` hashes has one window. Null and blank texts give an empty array.
    """
    if k < 1 or window < 1:
        raise ValueError("k and window must be at least 1")

    def combine_hashes(left: Column, right: Column, right_width: int) -> Column:
        return (left * pow(BASE, right_width, MODULUS) + right) % MODULUS

    def pack(hash_: Column, position: Column) -> Column:
        return F.shiftleft(hash_, 31).bitwiseOR(_MAX_POSITION - position)

    def unpack(sort_key: Column) -> Column:
        position = _MAX_POSITION - sort_key.bitwiseAND(_MAX_POSITION)
        hash_ = F.shiftright(sort_key, 31)
        return F.struct(
            hash_.cast("int").alias("hash"), position.cast("int").alias("position")
        )

    words = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"\S+"), 0)
    word_hashes = F.transform(
        words, lambda word: F.shiftrightunsigned(F.xxhash64(word), 34)
    )
    kgram_hashes = _sliding_reduce(word_hashes, k, combine_hashes, padding=0)
    minima = _sliding_reduce(
        F.transform(kgram_hashes, pack), window, lambda a, b, _: F.least(a, b), 2**62
    )
    return F.transform(F.array_distinct(minima), unpack)


def with_fingerprints(docs: DataFrame, k: int = 5, window: int = 4) -> DataFrame:
    """Add a ``fingerprint`` column computed from ``text``, replacing any existing one."""
    return docs.withColumn("fingerprint", winnow("text", k, window))


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hash sets, or 1 if both are empty."""
    a, b = left["hash"], right["hash"]
    similarity = F.try_divide(
        F.size(F.array_intersect(a, b)), F.size(F.array_union(a, b))
    )
    return F.coalesce(similarity, F.lit(1.0))


def format_fingerprint(fingerprint: Column) -> Column:
    """Format a fingerprint as space-separated ``<hash in hex>@<position>`` entries."""
    entries = F.transform(
        fingerprint,
        lambda entry: F.concat(F.hex(entry["hash"]), F.lit("@"), entry["position"]),
    )
    return F.array_join(entries, " ")


def _sliding_reduce(
    values: Column,
    width: int,
    combine: Callable[[Column, Column, int], Column],
    padding: int,
) -> Column:
    """Reduce each sliding window of ``width`` values with the associative function ``combine``.

    A non-empty array shorter than ``width`` is padded to fill one window.
    """

    def merge(left: Column, left_width: int, right: Column, right_width: int) -> Column:
        count = F.greatest(F.size(left) - right_width, F.lit(0))
        left = F.slice(left, 1, count)
        right = F.slice(right, left_width + 1, count)
        return F.zip_with(left, right, lambda a, b: combine(a, b, right_width))

    def reduce_windows(items: Column, size: int) -> Column:
        if size == 1:
            return items
        if size % 2:
            return _let(
                reduce_windows(items, size - 1),
                lambda acc: merge(acc, size - 1, items, 1),
            )
        return _let(
            reduce_windows(items, size // 2),
            lambda acc: merge(acc, size // 2, acc, size // 2),
        )

    def pad(items: Column) -> Column:
        pad_length = F.when(F.size(items) > 0, width - F.size(items)).otherwise(0)
        return F.concat(items, F.array_repeat(F.lit(padding).cast("long"), pad_length))

    return _let(_let(values, pad), lambda items: reduce_windows(items, width))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return F.transform(F.array(value), body)[0]
