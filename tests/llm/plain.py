"""Naive reference implementations of the operators. Input texts are keyed by ``doc_id``."""

import re
import string
from itertools import combinations
from os.path import commonprefix

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def connected_components(nodes, edges) -> dict:
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def jaccard_clusters(
    texts: dict, shingle_size: int = 5, threshold_percent: int = 80
) -> dict:
    """Return the shingle count, component ID and link count for each document."""
    shingles = {}
    for doc_id, text in texts.items():
        tokens = words((text or "").translate(_ASCII_LOWER))
        starts = range(max(len(tokens) - shingle_size + 1, 1 if tokens else 0))
        shingles[doc_id] = {
            " ".join(tokens[start : start + shingle_size]) for start in starts
        }
    links = []
    for a, b in combinations(shingles, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= threshold_percent * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            links.append((a, b))
    component_ids = connected_components(shingles, links)
    return {
        d: (len(shingles[d]), component_ids[d], sum(d in link for link in links))
        for d in shingles
    }


def deduplicate_words(texts: dict, ngram_size: int = 13) -> dict:
    seen_ngrams, deduplicated = set(), {}
    for doc_id in sorted(texts):
        tokens = words(texts[doc_id])
        ngrams = [
            tuple(tokens[start : start + ngram_size])
            for start in range(len(tokens) - ngram_size + 1)
        ]
        duplicate_starts = [
            start for start, ngram in enumerate(ngrams) if ngram in seen_ngrams
        ]
        duplicate_indices = {
            start + offset for start in duplicate_starts for offset in range(ngram_size)
        }
        deduplicated[doc_id] = [
            token for i, token in enumerate(tokens) if i not in duplicate_indices
        ]
        seen_ngrams.update(ngrams)
    return deduplicated


def deduplicate_lines(texts: dict, min_lines: int = 1, min_chars: int = 0) -> dict:
    """Remove non-blank runs of lines that meet the size thresholds and have an earlier occurrence."""
    suffixes_by_line, deduplicated = {}, {}
    for doc_id, text in sorted(texts.items()):
        lines, duplicate_indices = text.split("\n") if text else [], set()
        for start, line in enumerate(lines):
            earlier_suffixes = suffixes_by_line.setdefault(line, [])
            runs = (
                commonprefix([lines[start:], suffix]) for suffix in earlier_suffixes
            )
            run = max(runs, key=len, default=[])
            if (
                any(map(words, run))
                and len(run) >= min_lines
                and sum(map(len, run)) >= min_chars
            ):
                duplicate_indices.update(range(start, start + len(run)))
            earlier_suffixes.append(lines[start:])
        remaining_lines = (
            line for i, line in enumerate(lines) if i not in duplicate_indices
        )
        deduplicated[doc_id] = "\n".join(remaining_lines) if text else text
    return deduplicated
