"""Test best-fit packing against the tokenizers library and a reference best-fit-decreasing implementation."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, crc32, lit, spark_partition_id
from tokenizers import Tokenizer

from fleetblend.llm import queries
from fleetblend.llm.best_fit import assign_slots, pack_best_fit, plan_slots
from fleetblend.llm.bpe import TOKEN_ID
from fleetblend.llm.packing import assemble_sequences
from fleetblend.llm.vocabulary import resolve_vocabulary_path
from fleetblend.llm.word_bpe import WordBpeEncoder
from tests.compare import assert_same_rows, to_records
from tests.llm.corpus import make_edge_case_rows, with_clashing_columns
from tests.odd_fleet import frame

# Contractions, whitespace variants, digits, combining marks, letters with special lowercasing, and added tokens.
EDGE_CASE_FRAGMENTS = [
    *[
        "'s",
        "'S",
        "'re",
        "'ll",
        "'",
        "l",
        "A",
        "the",
        "!",
        ".",
        "</w>",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "<|",
    ],
    *[
        " ",
        "\n",
        "\x0b",
        "\x1c",
        "\x85",
        "\xa0",
        " ",
        "​",
        "\x00",
        "7",
        "42",
        "²",
        "٣",
        "Ⅻ",
    ],
    *["e", "́", "̣", "̸", "ᄀ", "ᅡ", "İ", "Σ", "ẞ", "K", "ÿ", "漢", "😀"],
]
edge_case_texts = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8"), max_size=14
).map("".join)


@pytest.fixture(scope="module")
def encoder() -> WordBpeEncoder:
    return WordBpeEncoder()


@pytest.fixture(scope="module")
def ids_of():
    reference_tokenizer = Tokenizer.from_file(
        str(resolve_vocabulary_path("word_bpe_49k.json"))
    )
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids


def reference_best_fit(lengths, capacity: int) -> list[int]:
    """Pack pieces one at a time with best-fit decreasing and return the sorted sequence fill levels."""
    fill_levels = []
    for length in sorted(lengths, reverse=True):
        candidates = [level for level in fill_levels if level + length <= capacity]
        if candidates:
            fill_levels.remove(max(candidates))
        fill_levels.append(max(candidates, default=0) + length)
    return sorted(fill_levels)


def validate_and_get_fill_levels(pieces: list[dict]) -> list[int]:
    """Assert that sequence ids and offsets have no gaps or overlaps, and return the sorted fill levels."""
    fill_levels = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == fill_levels[piece["sequence_id"]]
        fill_levels[piece["sequence_id"]] += piece["length"]
    assert sorted(fill_levels) == list(range(len(fill_levels)))
    return sorted(fill_levels.values())


def count_expected_pieces(rows, encode_text, capacity: int) -> Counter:
    documents = (
        (doc_id, np.array([*encode_text(text), 0], TOKEN_ID)) for doc_id, text in rows
    )
    return Counter(
        (
            doc_id,
            start // capacity,
            start,
            len(piece_tokens := ids[start : start + capacity]),
            zlib.crc32(piece_tokens),
        )
        for doc_id, ids in documents
        for start in range(0, len(ids), capacity)
    )


def count_actual_pieces(pieces: list[dict]) -> Counter:
    return Counter(
        tuple(row[name] for name in ("doc_id", "piece", "start", "length", "ids_crc32"))
        for row in pieces
    )


@settings(max_examples=400, deadline=None, derandomize=True, database=None)
@given(st.lists(edge_case_texts, max_size=5))
def test_token_ids_match_reference_tokenizer(encoder, ids_of, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    assert [
        ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])
    ] == list(map(ids_of, texts))


def test_rejects_incompatible_vocabulary():
    with pytest.raises(ValueError, match="word ends"):
        WordBpeEncoder("byte_bpe_50k.json")


@pytest.mark.parametrize("seed", range(20))
def test_histogram_plan_matches_reference_best_fit(seed):
    rng = random.Random(seed)
    capacity = rng.randint(1, 40)
    lengths = rng.choices(
        rng.choices(range(1, capacity + 1), k=rng.randint(1, 12)), k=300
    )
    assignments = [
        {
            "length": length,
            "sequence_id": sequence + n // per_sequence,
            "offset": offset + n % per_sequence * length,
        }
        for length, _, n_pieces, per_sequence, sequence, offset in plan_slots(
            Counter(lengths), capacity
        )
        for n in range(n_pieces)
    ]
    assert Counter(piece["length"] for piece in assignments) == Counter(lengths)
    assert validate_and_get_fill_levels(assignments) == reference_best_fit(
        lengths, capacity
    )


def test_plan_size_does_not_grow_with_corpus():
    rng = random.Random(0)
    histogram = {length: rng.randrange(10**12 // length) for length in range(1, 2049)}
    plan = plan_slots(histogram, 2048)
    assert (
        sum(slots.n_pieces for slots in plan) == sum(histogram.values())
        and len(plan) < 10 * 2048
    )


def test_query_packs_all_sample_tokens_and_matches_reference(
    spark, sample_dir, sample_docs, ids_of
):
    result = queries.best_fit_packing(spark, sample_dir)
    pieces = to_records(result)
    assert result.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    texts = ((doc_id, row["text"]) for doc_id, row in sample_docs.items())
    assert count_actual_pieces(pieces) == count_expected_pieces(texts, ids_of, 2048)
    assert validate_and_get_fill_levels(pieces) == reference_best_fit(
        [piece["length"] for piece in pieces], 2048
    )


def test_packs_and_assembles_edge_case_rows(odd_docs, no_docs, encoder, ids_of):
    packed = pack_best_fit(odd_docs, encoder, capacity=200)
    pieces = to_records(packed.withColumn("ids_crc32", crc32("token_ids")))
    assert count_actual_pieces(pieces) == count_expected_pieces(
        make_edge_case_rows(), ids_of, 200
    )
    assert sorted(
        row["n_tokens"] for row in to_records(assemble_sequences(packed, 200))
    ) == validate_and_get_fill_levels(pieces)
    assert to_records(pack_best_fit(no_docs, encoder)) == []


def test_slots_do_not_depend_on_partitioning_and_other_columns_pass_through(spark):
    rows = [(doc_id, 0, 3 if doc_id % 2 else doc_id % 16 + 1) for doc_id in range(600)]
    pieces = with_clashing_columns(
        frame(spark, "doc_id long, piece int, size int", rows)
    )
    pieces = pieces.withColumns(
        {"length": col("size"), "row": lit(1), "rank": lit(2), "lane": lit(3)}
    )
    first, second = (
        assign_slots(pieces.repartition(n), 16, lane_rows=40) for n in (1, 7)
    )
    assert first.columns == [*pieces.columns, "sequence_id"]
    assert_same_rows(first, second)
    assert_same_rows(first.drop("sequence_id", "offset"), pieces.drop("offset"))
    assert validate_and_get_fill_levels(to_records(first)) == reference_best_fit(
        [row[2] for row in rows], 16
    )


@pytest.mark.parametrize("doc_id", ["id", "bigint(NULL)"])
def test_skewed_length_is_ranked_across_many_partitions(no_broadcast, doc_id):
    no_broadcast.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    pieces = no_broadcast.range(6_000).selectExpr(
        f"{doc_id} AS doc_id", "0 AS piece", "1L AS length"
    )
    assignments = to_records(
        assign_slots(pieces, 100, lane_rows=100).withColumn(
            "task", spark_partition_id()
        )
    )
    assert (
        validate_and_get_fill_levels(assignments) == [100] * 60
        and max(Counter(row["task"] for row in assignments).values()) < 1_000
    )


def test_rejects_piece_longer_than_capacity(spark):
    with pytest.raises(ValueError, match="length from 1 to 8"):
        assign_slots(
            frame(spark, "doc_id long, piece int, length long", [(1, 0, 9)]), 8
        )
