"""Tests for Lempel-Ziv fingerprints against the exact Jaccard similarity of the phrase sets."""

from __future__ import annotations

import pytest

from fleetblend.llm import lz_fingerprints
from fleetblend.llm.lz_fingerprints import (
    SIGNATURE_SIZE,
    fingerprint,
    jaccard_similarity,
)
from tests.compare import to_records
from tests.llm.corpus import make_edge_case_rows, prose
from tests.odd_fleet import frame


def reference_lz_phrases(text: str | None) -> set[bytes]:
    data = (text or "").encode()
    phrases = set()
    start = 0
    for end in range(1, len(data) + 1):
        if data[start:end] not in phrases:
            phrases.add(data[start:end])
            start = end
    return phrases


def jaccard(left_text: str | None, right_text: str | None) -> float:
    a = reference_lz_phrases(left_text)
    b = reference_lz_phrases(right_text)
    return len(a & b) / len(a | b) if a | b else 1.0


def estimate_similarities(spark, pairs, size: int = SIGNATURE_SIZE) -> list[float]:
    fingerprints_df = frame(spark, "a string, b string", pairs).select(
        fingerprint("a", size), fingerprint("b", size)
    )
    return [
        value
        for (value,) in fingerprints_df.toDF("a", "b")
        .select(jaccard_similarity("a", "b", size))
        .collect()
    ]


def test_similarity_is_exact_for_short_texts(spark):
    pairs = [
        ("aababc", "aab"),
        ("abc", "xyz"),
        ("é😀é😀", "é😀"),
        ("", None),
        ("a", ""),
        ("\x00" * 6, "\x00" * 3),
    ]
    pairs += [(prose(seed, 10), prose(seed + 1, 10)) for seed in range(20)]
    assert estimate_similarities(spark, pairs) == pytest.approx(
        [jaccard(*pair) for pair in pairs]
    )
    assert jaccard(*pairs[0]) == 2 / 3


def test_long_text_similarity_approximates_jaccard_and_increases_with_overlap(spark):
    text = prose(0, 3_000)
    other = prose(1, 3_000, "bb")
    pairs = [
        (
            text,
            text[: len(text) * quarters // 4]
            + other[: len(text) * (4 - quarters) // 4],
        )
        for quarters in range(5)
    ]
    estimates = estimate_similarities(spark, pairs, size=1_024)
    assert estimates == pytest.approx([jaccard(*pair) for pair in pairs], abs=0.05)
    assert estimates == sorted(estimates) and estimates[-1] == 1


@pytest.mark.parametrize(
    "text", ["", "a" * 5_000, "\x00" * 9, prose(0, 9_000, "bb")], ids=len
)
def test_flat_table_for_long_texts_produces_same_fingerprint(monkeypatch, text):
    expected = lz_fingerprints._smallest_hashes(text.encode(), 10**6)
    monkeypatch.setattr(lz_fingerprints, "_FLAT_FROM_BYTES", 0)
    assert list(lz_fingerprints._smallest_hashes(text.encode(), 10**6)) == list(
        expected
    )
    assert len(lz_fingerprints.phrase_offsets(text.encode())) - 1 == len(
        reference_lz_phrases(text)
    )


def test_fingerprint_does_not_truncate_long_text(spark):
    text = prose(0, 30_000)
    assert (
        estimate_similarities(spark, [(text, text + prose(1, 30_000, "cc"))])[0] < 0.7
    )


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    fingerprints = [
        row["fingerprint"]
        for row in to_records(odd_docs.withColumn("fingerprint", fingerprint("text")))
    ]
    fingerprint_by_text = {}
    for (_, text), actual in zip(make_edge_case_rows(), fingerprints, strict=True):
        assert len(actual) == min(
            len(reference_lz_phrases(text)), SIGNATURE_SIZE
        ) and actual == sorted(set(actual))
        assert fingerprint_by_text.setdefault(text or "", actual) == actual
    assert no_docs.select(fingerprint("text")).isEmpty()
