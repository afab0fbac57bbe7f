"""Tests for exact deduplication: parity with reference SQL and correctness of the heavy-hitter split."""

from __future__ import annotations

import random
from collections import Counter
from itertools import batched

import duckdb
import pyarrow as pa
import pytest

from fleetblend.llm import queries
from fleetblend.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    find_heavy_hitters,
    misra_gries,
)
from fleetblend.llm.simhash import drop_near_duplicates
from tests.compare import assert_same_rows, get_physical_plan, to_records
from tests.llm.corpus import DOCUMENTS_SCHEMA, make_documents
from tests.odd_fleet import frame


@pytest.fixture(scope="module")
def skewed(spark):
    """Return documents where two texts cover a third and about a tenth of the rows; others occur at most twice."""
    text_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 7 = 0 THEN 'warm' ELSE string(id div 2) END AS text"
    return spark.range(0, 6_000, numPartitions=5).selectExpr("id AS doc_id", text_expr)


def test_query_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
        expected = conn.sql(queries.EXACT_DEDUP_SQL).to_arrow_table()
    assert not all(expected["kept"].to_pylist())
    assert_same_rows(queries.exact_dedup(spark, sample_dir), expected)


@pytest.mark.parametrize("counters", [1, 5, 40])
def test_misra_gries_respects_size_and_error_bounds(counters):
    rng = random.Random(counters)
    digests = [str(int(rng.paretovariate(0.7))).encode() for _ in range(3_000)]
    batches = (
        pa.record_batch({"digest": list(batch)}) for batch in batched(digests, 170)
    )
    summary = {
        row["digest"]: row["n"]
        for batch in misra_gries(batches, counters)
        for row in batch.to_pylist()
    }
    assert len(summary) <= counters
    assert all(
        0 <= n - summary.get(digest, 0) <= 3_000 / (counters + 1)
        for digest, n in Counter(digests).items()
    )


def test_heavy_hitters_are_only_frequent_digests_with_exact_counts(skewed):
    heavy_hitters_df = find_heavy_hitters(
        skewed.selectExpr("doc_id", "binary(text) AS digest"), counters=30
    )
    assert sorted(map(tuple, heavy_hitters_df.collect())) == [
        (b"hot", 5_997, 2_000),
        (b"warm", 5_999, 572),
    ]


@pytest.mark.parametrize("counters", [1, 10, 100_000])
def test_heavy_hitter_split_does_not_change_result(skewed, counters):
    ids_by_text: dict[str, list[int]] = {}
    for doc_id, text in skewed.collect():
        ids_by_text.setdefault(text, []).append(doc_id)
    expected = {
        (doc_id, max(ids), len(ids), doc_id == max(ids))
        for ids in ids_by_text.values()
        for doc_id in ids
    }
    assert (
        set(
            map(tuple, find_exact_duplicates(skewed, counters).drop("digest").collect())
        )
        == expected
    )
    deduped_rows = drop_exact_duplicates(skewed, counters).collect()
    assert sorted(map(tuple, deduped_rows)) == sorted(
        (max(ids), text) for text, ids in ids_by_text.items()
    )


def test_dedup_does_not_normalize_case_whitespace_or_unicode(spark):
    assert (
        drop_exact_duplicates(
            make_documents(spark, ["a b", "A b", "a  b", "a b ", "é", "é"])
        ).count()
        == 6
    )


@pytest.mark.parametrize("counters", [1, 1_000])
def test_handles_edge_case_rows(odd_docs, counters):
    actual = Counter(
        tuple(row)
        for row in find_exact_duplicates(odd_docs, counters).drop("digest").collect()
    )
    singletons = {
        (doc_id, doc_id, 1, True): 1 for doc_id in (3, None, 6, 9, -(2**63), 2**63 - 1)
    }
    duplicates = {
        (1, 2, 2, False): 1,
        (2, 2, 2, True): 1,
        (5, 5, 2, True): 2,
        (6, 7, 2, False): 1,
        (7, 7, 2, True): 1,
    }
    assert actual == singletons | duplicates

    deduped_df = drop_exact_duplicates(odd_docs, counters)
    assert deduped_df.columns == odd_docs.columns
    assert Counter(row["doc_id"] for row in to_records(deduped_df)) == Counter(
        [2, 3, None, 5, 6, 7, 9, -(2**63), 2**63 - 1]
    )


@pytest.mark.parametrize("drop", [drop_exact_duplicates, drop_near_duplicates])
def test_tie_break_is_order_independent_and_unique_ids_avoid_text_shuffle(spark, drop):
    rows = [(7, "the same text", "aa", f"source {i}", 13) for i in range(20)]
    first, second = (
        drop(frame(spark, DOCUMENTS_SCHEMA, input_rows)).collect()
        for input_rows in (rows, rows[::-1])
    )
    assert first == second and len(first) == 1
    assert "hashpartitioning" not in get_physical_plan(
        drop(make_documents(spark, ["one text", "one text", "another"]))
    )


def test_handles_empty_input(no_docs):
    assert (
        find_exact_duplicates(no_docs).isEmpty()
        and drop_exact_duplicates(no_docs).isEmpty()
    )
