"""Tests for SimHash fingerprints, the grid join and connected components against brute-force references."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from fleetblend.llm import queries
from fleetblend.llm.components import connected_components
from fleetblend.llm.simhash import (
    SimHashConfig,
    drop_near_duplicates,
    find_near_duplicates,
    find_near_pairs,
    simhash,
)
from fleetblend.sources import scratch
from fleetblend.sources.scratch import materialize
from tests.compare import index_by, get_physical_plan, to_records
from tests.llm.corpus import make_documents, make_edge_case_rows, prose
from tests.odd_fleet import frame


def fingerprint_by_hand(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components |= dict.fromkeys(components[b], components[a])
    return {node: min(component) for node, component in components.items()}


def hamming_distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


@pytest.mark.parametrize(
    "text",
    ["", " \x0b", "One", "ÉA\x0cb", "a b\x1cc d", "a b c d", "x " * 70_000, prose(1)],
)
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(text):
    assert simhash(text.encode(), 3) % 2**64 == fingerprint_by_hand(text)


@pytest.mark.parametrize(
    ("max_distance", "segment_bits"),
    [(0, 2), (1, 2), (2, 2), (2, 4), (2, 16), (3, 4), (4, 8)],
)
def test_grid_join_finds_each_near_pair_exactly_once(spark, max_distance, segment_bits):
    rng, fingerprints = random.Random(max_distance), set()
    for centre in (0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(4))):
        noise_bits = [0, 1, 2, 3, 62, 63, *rng.sample(range(4, 62), 4)]
        fingerprints |= {
            centre ^ sum(1 << bit for bit in rng.sample(noise_bits, rng.randrange(5)))
            for _ in range(60)
        }
    signed_fingerprints = sorted(
        value - 2**64 * (value >> 63) for value in fingerprints
    )
    fingerprints_df = frame(
        spark, "fingerprint long", [(value,) for value in signed_fingerprints]
    )
    pairs_df = find_near_pairs(
        fingerprints_df, SimHashConfig(3, max_distance, segment_bits)
    )
    expected = [
        pair
        for pair in combinations(signed_fingerprints, 2)
        if hamming_distance(*pair) <= max_distance
    ]
    assert sorted(map(tuple, pairs_df.collect())) == expected
    assert not re.search("Cartesian|NestedLoop|Python", get_physical_plan(pairs_df))


def test_grid_join_reuses_one_shuffle_for_both_sides(no_broadcast):
    fingerprints_df = materialize(
        no_broadcast.range(2_000).selectExpr(
            "xxhash64(id div 2) ^ (id % 2 * 5) AS fingerprint"
        )
    )
    pairs_df = find_near_pairs(fingerprints_df)
    assert len(pairs_df.collect()) == 1_000 and "ReusedExchange" in get_physical_plan(
        pairs_df
    )


def test_grid_join_does_not_broadcast_cells_of_small_materialized_table(spark):
    fingerprints_df = materialize(
        spark.range(2_000).selectExpr(
            "xxhash64(id div 2) ^ (id % 2 * 5) AS fingerprint"
        )
    )
    pairs_df = find_near_pairs(fingerprints_df)
    assert len(pairs_df.collect()) == 1_000 and "Broadcast" not in get_physical_plan(
        pairs_df
    )


@pytest.mark.parametrize("operator", [find_near_duplicates, drop_near_duplicates])
def test_exploded_fingerprints_are_not_broadcast(spark, monkeypatch, operator):
    plans, original_write = [], scratch.write_parquet

    def capture_plan_and_write(df, path, **options):
        plans.append(get_physical_plan(df))
        original_write(df, path, **options)

    monkeypatch.setattr(scratch, "write_parquet", capture_plan_and_write)
    operator(make_documents(spark, [prose(1), prose(2)]))
    (explode_plan,) = (plan for plan in plans if "Generate" in plan)
    assert "Broadcast" not in explode_plan


def test_find_near_duplicates_does_not_broadcast_corpus_sized_tables(
    spark, monkeypatch
):
    plans, original_write = [], scratch.write_parquet

    def capture_plan_and_write(df, path, **options):
        plans.append(get_physical_plan(df))
        original_write(df, path, **options)

    monkeypatch.setattr(scratch, "write_parquet", capture_plan_and_write)
    result_df = find_near_duplicates(
        make_documents(spark, [f"{prose(0, 1_000)} {i}" for i in range(40)])
    )
    rows = result_df.collect()
    assert len({row.fingerprint for row in rows}) > 1 and {
        row.component_id for row in rows
    } == {0}
    assert not any(
        "Broadcast" in plan for plan in [*plans, get_physical_plan(result_df)]
    )


def test_connected_components_match_reference_on_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "60")
    edges = [(node, node + 1) for node in range(600)] + [
        (-1, -leaf) for leaf in range(2, 300)
    ]
    edges += [tuple(rng.sample(range(1_000, 1_400), 2)) for _ in range(200)]
    rng.shuffle(edges)
    actual = dict(
        connected_components(frame(session, "a long, b long", edges)).collect()
    )
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert actual.keys() == expected.keys()
    label_pairs = {(actual[node], expected[node]) for node in expected}
    assert len(label_pairs) == len(set(actual.values())) == len(set(expected.values()))


def test_query_matches_all_pairs_comparison(spark, sample_docs, tmp_path):
    texts, data_dir = [doc["text"] for doc in sample_docs.values()], str(tmp_path)
    texts += [
        f"{text} {suffix}"
        for text in texts[:60]
        for suffix in ("one", "one two", "one two three")
    ]
    make_documents(spark, texts).write.parquet(f"{data_dir}/documents.parquet")
    fingerprints = dict(enumerate(map(fingerprint_by_hand, texts)))
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 2
    ]
    component_ids = reference_connected_components(fingerprints, edges)
    assert any(fingerprints[a] != fingerprints[b] for a, b in edges)
    actual = {
        doc_id: tuple(row.values())
        for doc_id, row in index_by(
            queries.simhash_near_dedup(spark, data_dir), "doc_id"
        ).items()
    }
    assert actual == {
        doc_id: (doc_id, f"{value:016x}", component_ids[doc_id])
        for doc_id, value in fingerprints.items()
    }


def test_keeps_one_row_per_component(spark):
    base_text = prose(0, 3_000)
    docs = make_documents(
        spark, [*map(prose, range(1, 20)), *(f"{base_text} {i}" for i in range(40))]
    )
    component_ids = {row.component_id for row in find_near_duplicates(docs).collect()}
    assert (
        sorted(row.doc_id for row in drop_near_duplicates(docs).collect())
        == sorted(component_ids)
        == list(range(20))
    )


def test_handles_edge_case_rows(odd_docs):
    actual = Counter(
        (doc_id, value % 2**64, component_id)
        for doc_id, value, component_id in find_near_duplicates(odd_docs).collect()
    )
    component_ids = {2: 1, 3: 1, 7: 6}
    assert actual == Counter(
        (doc_id, fingerprint_by_hand(text), component_ids.get(doc_id, doc_id))
        for doc_id, text in make_edge_case_rows()
    )

    deduped_df = drop_near_duplicates(odd_docs)
    assert deduped_df.columns == odd_docs.columns
    assert Counter(row["doc_id"] for row in to_records(deduped_df)) == Counter(
        [1, None, 5, 6, 6, 9, -(2**63), 2**63 - 1]
    )


def test_handles_empty_input(no_docs):
    assert (
        find_near_duplicates(no_docs).isEmpty()
        and drop_near_duplicates(no_docs).isEmpty()
    )
