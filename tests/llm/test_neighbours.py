"""Tests for neighbour and revision comparisons against a global sort and exact phrase-set similarity."""

from __future__ import annotations

from collections import Counter
from zlib import crc32

import pytest
from pyspark.sql.functions import spark_partition_id

from fleetblend.llm.lz_fingerprints import fingerprint
from fleetblend.llm.neighbours import compare_with_next, compare_with_revision
from tests.compare import get_physical_plan, to_records
from tests.llm.corpus import (
    make_documents,
    make_edge_case_rows,
    prose,
    with_clashing_columns,
)
from tests.llm.test_lz_fingerprints import jaccard


def sort_in_reading_order(rows: list[tuple]) -> list[tuple]:
    filled_rows = ((doc_id, text or "") for doc_id, text in rows)
    return sorted(
        filled_rows,
        key=lambda row: (row[0] is not None, row[0], crc32(row[1].encode()), row[1]),
    )


def reference_neighbours(rows: list[tuple]) -> Counter:
    sorted_rows = sort_in_reading_order(rows)
    return Counter(
        (*row, next_text)
        for row, (_, next_text) in zip(sorted_rows, sorted_rows[1:] + sorted_rows[:1])
    )


def collect_neighbours(result_df) -> Counter:
    return Counter(
        (row["doc_id"], row["text"], row["next_text"]) for row in to_records(result_df)
    )


@pytest.mark.parametrize("range_bytes", [50, 10**6])
def test_pairs_edge_case_rows_with_next_row_across_ranges(spark, range_bytes):
    rows = make_edge_case_rows() + [(10 + i**3, prose(i, i % 9)) for i in range(300)]
    result_df = compare_with_next(
        with_clashing_columns(make_documents(spark, rows)), range_bytes
    )
    assert collect_neighbours(result_df) == reference_neighbours(
        rows
    ) and "SinglePartition" not in get_physical_plan(result_df)


@pytest.mark.parametrize("crowded", [None, 0, 50, 99])
def test_skewed_id_is_split_across_partitions(spark, crowded):
    rows = [(i, prose(i, 8)) for i in range(100)] + [
        (crowded, prose(seed, 8)) for seed in range(400)
    ]
    result_df = compare_with_next(make_documents(spark, rows), 1_000).withColumn(
        "task", spark_partition_id()
    )
    assert collect_neighbours(result_df) == reference_neighbours(rows)
    assert (
        max(Counter(row["task"] for row in to_records(result_df)).values())
        < len(rows) / 3
    )


@pytest.mark.parametrize("crowded", [None, 0, 5, 9])
def test_preserves_neighbours_when_duplicates_leave_ranges_empty(spark, crowded):
    rows = [(i, prose(i, 8)) for i in range(10) if i != crowded] + [
        (crowded, "again")
    ] * 300
    assert collect_neighbours(
        compare_with_next(make_documents(spark, rows), 300)
    ) == reference_neighbours(rows)


@pytest.mark.parametrize("rows", [[], [(4, None)]])
def test_handles_empty_and_single_row_input(spark, rows):
    assert collect_neighbours(
        compare_with_next(make_documents(spark, rows))
    ) == reference_neighbours(rows)


def test_neighbour_similarity_matches_jaccard_for_short_texts(spark):
    rows = to_records(
        compare_with_next(
            make_documents(spark, [prose(seed, seed % 12) for seed in range(30)]), 200
        )
    )
    expected = [jaccard(row["text"], row["next_text"]) for row in rows]
    assert len(rows) == 30 and [row["near_next"] for row in rows] == pytest.approx(
        expected
    )


def test_revision_similarity_matches_jaccard_for_short_and_null_texts(spark):
    docs = make_documents(
        spark, [None, *(prose(seed, seed % 12) for seed in range(30))]
    )
    drafts_df = docs.selectExpr(
        "*",
        "IF(doc_id % 5 = 0, NULL, substr(text, 9)) AS draft",
        "'stale' AS near_draft",
    )
    rows = to_records(
        compare_with_revision(
            drafts_df.withColumn("fingerprint", fingerprint("text")), "draft"
        )
    )
    expected = [jaccard(row["text"], row["draft"]) for row in rows]
    assert len(rows) == 31 and [row["near_draft"] for row in rows] == pytest.approx(
        expected
    )
