"""Tests that sequence packing preserves all tokens in order and matches the brute-force minimum cut cost."""

from __future__ import annotations

import random
import zlib
from collections import Counter
from itertools import accumulate, combinations, groupby, pairwise

import numpy as np
import pytest

from fleetblend.llm import queries
from fleetblend.llm.id_ranges import partition_by_id_range, plan_ranges, range_by_id
from fleetblend.llm.packing import (
    PackingConfig,
    assemble_sequences,
    find_min_cost_cuts,
    pack,
)
from tests.compare import to_records
from tests.llm.corpus import make_documents, make_edge_case_rows, prose


def encode_text(tokenizer, text: str | None) -> list[int]:
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def unpack_token_ids(row: dict) -> list[int]:
    return np.frombuffer(row["token_ids"], "<u4").tolist()


def validate_and_group_by_sequence(
    pieces_df, max_length: int = 1024
) -> list[list[dict]]:
    """Group pieces by sequence, asserting that they are contiguous and fit within `max_length`."""
    sorted_pieces = sorted(
        to_records(pieces_df), key=lambda piece: (piece["sequence_id"], piece["offset"])
    )
    sequences = [
        list(group)
        for _, group in groupby(sorted_pieces, lambda piece: piece["sequence_id"])
    ]
    for sequence in sequences:
        end_offsets = list(accumulate(piece["length"] for piece in sequence))
        assert [piece["offset"] for piece in sequence] == [
            0,
            *end_offsets[:-1],
        ] and end_offsets[-1] <= max_length
    return sequences


@pytest.mark.parametrize("seed", range(40))
def test_cut_cost_matches_brute_force_minimum(seed):
    rng, max_length = random.Random(seed), 12
    positions = [0, *accumulate(rng.randint(1, 7) for _ in range(11))]
    penalties = {position: rng.choice([0, 2, 9, 20]) for position in positions}

    def compute_cost(cuts) -> float:
        sizes = [end - start for start, end in pairwise(cuts)]
        padding = (
            sum(max_length - size for size in sizes)
            if max(sizes) <= max_length
            else np.inf
        )
        return padding + sum(map(penalties.get, cuts[1:]))

    candidates = (
        [0, *inner, positions[-1]]
        for n in range(11)
        for inner in combinations(positions[1:-1], n)
    )
    cuts = find_min_cost_cuts(positions, list(penalties.values()), max_length)
    assert (cuts[0], cuts[-1], compute_cost(cuts)) == (
        0,
        positions[-1],
        min(map(compute_cost, candidates)),
    )


def test_packs_all_sample_tokens_in_order_with_high_fill_rate(
    spark, sample_dir, sample_docs, tokenizer
):
    sequences = validate_and_group_by_sequence(queries.packing(spark, sample_dir))
    pieces = sum(sequences, [])
    pieces_by_doc = [
        (doc_id, list(group))
        for doc_id, group in groupby(pieces, lambda piece: piece["doc_id"])
    ]
    assert [doc_id for doc_id, _ in pieces_by_doc] == sorted(sample_docs)
    for doc_id, doc_pieces in pieces_by_doc:
        token_ids = np.array(encode_text(tokenizer, sample_docs[doc_id]["text"]), "<u4")
        start = 0
        for piece in doc_pieces:
            checksum = zlib.crc32(token_ids[start : start + piece["length"]])
            assert (piece["start"], piece["doc_tokens"], piece["ids_crc32"]) == (
                start,
                len(token_ids),
                checksum,
            )
            start += piece["length"]
        assert start == len(token_ids)
    assert sum(piece["length"] for piece in pieces) > 0.95 * 1024 * len(sequences)


def test_splitting_long_sentences_improves_fill_rate(spark, sample_dir, codec):
    sequences = validate_and_group_by_sequence(
        pack(
            queries.read_table(spark, sample_dir),
            codec,
            PackingConfig(long_sentence=64),
        )
    )
    assert sum(
        piece["length"] for sequence in sequences for piece in sequence
    ) > 0.97 * 1024 * len(sequences)


def test_splits_only_sentences_exceeding_sequence_length(spark, codec):
    sentence = " a" * 699 + "."
    pieces = sum(
        validate_and_group_by_sequence(
            pack(make_documents(spark, [sentence * 3, " a" * 2_047]), codec)
        ),
        [],
    )
    assert [piece["length"] for piece in pieces] == [700, 700, 701, 1024, 1024]


def test_cuts_prefer_document_then_sentence_boundaries(spark, codec, tokenizer):
    texts = ["a b c d e f", "a b c. d e f. g h i. j k l.", "a b"]
    pieces_df = pack(
        make_documents(spark, texts), codec, PackingConfig(length=8, sentence_penalty=2)
    )
    decoded = [
        [tokenizer.decode(unpack_token_ids(piece)) for piece in sequence]
        for sequence in validate_and_group_by_sequence(pieces_df, 8)
    ]
    assert decoded == [
        ["a b c d e f!"],
        ["a b c. d e f."],
        [" g h i."],
        [" j k l.!", "a b!"],
    ]


def test_preserves_all_tokens_of_edge_case_rows(codec, tokenizer, odd_docs, no_docs):
    pieces = sum(
        validate_and_group_by_sequence(pack(odd_docs, codec, range_bytes=2_000)), []
    )
    sorted_rows = sorted(
        make_edge_case_rows(),
        key=lambda row: (row[0] is not None, row[0], row[1] or ""),
    )
    expected = [
        (doc_id, token)
        for doc_id, text in sorted_rows
        for token in encode_text(tokenizer, text)
    ]
    assert [
        (piece["doc_id"], token)
        for piece in pieces
        for token in unpack_token_ids(piece)
    ] == expected
    assert pack(no_docs, codec).isEmpty()


def test_result_is_independent_of_row_order_and_batch_size(spark, codec):
    rows = [(i * 10**15, prose(i, 60)) for i in range(-150, 150)]
    small_batch_session = spark.newSession()
    small_batch_session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    small_batch_session.conf.set("spark.sql.shuffle.partitions", "3")
    input_dfs = make_documents(spark, rows), make_documents(
        small_batch_session, rows[::-1]
    ).repartition(5)
    first, second = (
        validate_and_group_by_sequence(pack(docs, codec, range_bytes=20_000))
        for docs in input_dfs
    )
    assert (
        first == second
        and len({sequence[0]["sequence_id"] >> 40 for sequence in first}) > 3
    )


def test_ranges_are_balanced_for_non_uniform_ids(spark):
    docs = spark.range(20_000).selectExpr(
        "id * id * id AS doc_id", "repeat('x', 84) AS text"
    )
    starts = plan_ranges(docs, 100_000).starts
    rows_per_range = dict(
        docs.groupBy(range_by_id(docs.doc_id, starts)).count().collect()
    )
    assert (
        sorted(rows_per_range) == list(range(len(starts) + 1))
        and max(rows_per_range.values()) < 2_000
    )


def test_partition_count_scales_with_corpus_size(spark, monkeypatch):
    monkeypatch.setattr("fleetblend.llm.id_ranges.TASK_BYTES", 100_000)
    input_dfs = (
        spark.range(n).selectExpr("id AS doc_id", "repeat('x', 84) AS text")
        for n in (4_000, 20_000)
    )
    partition_id_dfs = (
        partition_by_id_range(docs, 10_000)
        .selectExpr("spark_partition_id()")
        .distinct()
        for docs in input_dfs
    )
    assert [df.count() for df in partition_id_dfs] == [8, 20]


@pytest.mark.parametrize("crowded_id", ["NULL", "7001"])
@pytest.mark.parametrize("crowded_text", ["'copy'", "string(id)"])
def test_skewed_id_is_split_across_ranges(spark, crowded_id, crowded_text):
    columns = (
        f"IF(id % 3 = 0, {crowded_id}, id) AS doc_id",
        f"IF(id % 3 = 0, {crowded_text}, 'word') AS text",
    )
    docs = spark.range(15_000).selectExpr(*columns)
    rows = sorted(
        partition_by_id_range(docs, 10_000).collect(), key=lambda row: row.id_range
    )
    assert Counter(row[1:] for row in rows) == Counter(map(tuple, docs.collect()))
    assert max(Counter(row.id_range for row in rows).values()) < 1_200
    doc_ids = [-1 if row.doc_id is None else row.doc_id for row in rows]
    assert doc_ids == sorted(doc_ids)


def test_packs_all_duplicates_of_skewed_id_regardless_of_partitioning(
    spark, codec, tokenizer
):
    docs = spark.range(20_002).selectExpr(
        "CASE id WHEN 0 THEN 1 WHEN 1 THEN 9 ELSE 5 END AS doc_id", "'a b.' AS text"
    )
    first, second = (
        validate_and_group_by_sequence(pack(df, codec, range_bytes=100_000))
        for df in (docs, docs.repartition(3))
    )
    assert (
        first == second
        and len({sequence[0]["sequence_id"] >> 40 for sequence in first}) >= 3
    )
    expected = [(doc_id, encode_text(tokenizer, "a b.")) for doc_id in (1, 5, 9)]
    pieces = [
        (piece["doc_id"], unpack_token_ids(piece))
        for sequence in first
        for piece in sequence
    ]
    assert pieces == [expected[0], *[expected[1]] * 20_000, expected[2]]


def test_sequences_are_padded_unless_length_is_power_of_two(spark, codec, tokenizer):
    texts = ["a b c d e f g h", "a b c d e f g"]
    pieces_df = pack(make_documents(spark, texts), codec, PackingConfig(length=12))
    first, second = to_records(
        assemble_sequences(pieces_df, length=12, pad_id=7).orderBy("sequence_id")
    )
    assert (first["n_tokens"], unpack_token_ids(first)) == (
        9,
        encode_text(tokenizer, texts[0]) + [7] * 3,
    )
    assert (second["n_tokens"], unpack_token_ids(second)) == (
        8,
        encode_text(tokenizer, texts[1]),
    )
