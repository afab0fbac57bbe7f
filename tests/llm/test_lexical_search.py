"""Tests for Bloom signature search against brute-force BM25 scoring of every query-document pair."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from fleetblend.llm import lexical_search, queries
from fleetblend.llm.lexical_search import Bm25Params, build_index, search
from fleetblend.llm.signatures import TERM_PATTERN, TIERS, IndexBlock, term_hashes
from tests.compare import assert_same_rows, to_records
from tests.llm.corpus import (
    make_documents,
    make_edge_case_rows,
    prose,
    run_corpus_sql,
    with_clashing_columns,
)
from tests.odd_fleet import frame


def count_terms(text: str | None) -> Counter:
    return Counter(
        term.encode().lower().decode() for term in re.findall(TERM_PATTERN, text or "")
    )


def reference_bm25_search(
    docs: list[tuple], items: list[tuple], k: int, k1: int = 8, b: int = 75
) -> list[dict]:
    corpus = [(doc_id, tf) for doc_id, text in docs if (tf := count_terms(text))]
    n_docs = len(corpus)
    total_terms = sum(tf.total() for _, tf in corpus)
    doc_freq = Counter(term for _, tf in corpus for term in tf)
    query_by_item = {}
    hits = []
    for item_id, text in set(items):
        query_by_item[item_id] = query_by_item.get(item_id, Counter()) + count_terms(
            text
        )

    def score(query: Counter, tf: Counter) -> int:
        length_norm = 100 - b + b * tf.total() * n_docs // total_terms
        idf = {
            term: math.floor(
                1000 * math.log((2 * n_docs + 2) / (2 * doc_freq[term] + 1))
            )
            for term in query & tf
        }
        return sum(
            query[t] * w * (10**9 * tf[t] // (1000 * tf[t] + k1 * length_norm))
            for t, w in idf.items()
        )

    for item_id, query in query_by_item.items():
        ranking = sorted(
            (-score(query, tf), doc_id is None, doc_id) for doc_id, tf in corpus
        )
        top_k = enumerate((hit for hit in ranking[:k] if hit[0]), 1)
        hits += [
            {"item_id": item_id, "rank": rank, "doc_id": hit[2], "score": -hit[0]}
            for rank, hit in top_k
        ]
    return hits


def make_items_df(spark, items):
    return with_clashing_columns(frame(spark, "item_id long, text string", items))


def make_block(texts: list[str], bits_per_term: int) -> IndexBlock:
    return IndexBlock.from_row(
        IndexBlock.of(
            pa.array(range(len(texts))), pa.array(texts), bits_per_term
        ).as_row()
    )


def test_score_matches_hand_computed_value(spark):
    index = build_index(make_documents(spark, ["Wind wind sun", "sun", "--", "Über"]))
    actual = to_records(search(index, make_items_df(spark, [(1, "WIND, über wind")])))
    # 3 indexed documents contain 5 terms in total, so idf = floor(1000 ln(8 / 3)) = 980 and length_norm = 25 + 135.
    assert actual == [
        {"item_id": 1, "rank": 1, "doc_id": 0, "score": 2 * 980 * (2 * 10**9 // 3280)}
    ]


def test_query_matches_reference_sql(spark, sample_dir):
    result_df = queries.lexical_search(spark, sample_dir)
    assert result_df.dtypes == [
        ("item_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert_same_rows(result_df, run_corpus_sql(sample_dir, queries.LEXICAL_SEARCH_SQL))


@pytest.mark.parametrize(
    ("bits_per_term", "group_terms", "scoring"),
    [
        (14, 10**6, Bm25Params()),
        (1, 900, Bm25Params()),
        (14, 10**6, Bm25Params(0, 100)),
    ],
)
def test_search_is_exact_with_edge_cases_duplicates_and_small_signatures(
    spark, bits_per_term, group_terms, scoring
):
    docs = make_edge_case_rows() + [
        (100 + n, prose(n, 5 + n, "aa" if n % 3 else "bb")) for n in range(150)
    ]
    docs += [(1_000 - n, prose(77)) for n in range(90)] + [
        (None, prose(77)),
        (None, prose(1)),
    ]
    items = [(n, prose(n, 12, "aa" if n % 3 else "bb")) for n in range(8)] + [
        (8, None),
        (9, ""),
        (10, "unheard"),
    ]
    items += [
        (None, prose(77)),
        (11, "漢字 IT"),
        (11, "漢字 IT"),
        (11, "12"),
        (12, prose(9, 3_000)),
        (13, "ab" * 20_000),
    ]
    index = build_index(
        with_clashing_columns(make_documents(spark, docs)).repartition(3), bits_per_term
    )
    result_df = search(index, make_items_df(spark, items), 5, scoring, group_terms)
    assert_same_rows(
        result_df,
        reference_bm25_search(docs, items, 5, scoring.k1_tenths, scoring.b_percent),
    )


def test_empty_inputs_return_no_rows(spark, no_docs):
    assert (
        to_records(search(build_index(no_docs), make_items_df(spark, [(1, "sun")])))
        == []
    )
    assert (
        to_records(
            search(
                build_index(make_documents(spark, ["sun", None])),
                make_items_df(spark, []),
            )
        )
        == []
    )


def test_signatures_have_no_false_negatives_and_few_false_positives():
    texts = [prose(seed, 3 * seed + 1) for seed in range(150)]
    block = make_block(texts, 14)
    terms = block.terms.to_pylist()[:500]
    term_freqs = [count_terms(texts[doc_id]) for doc_id in block.doc_ids.to_pylist()]
    counts = np.array([[tf[term] for tf in term_freqs] for term in terms])
    maybe_present = np.unpackbits(
        block.may_hold(term_hashes(pa.array(terms))), axis=2, count=len(texts)
    ).astype(bool)
    present = counts[:, None] >= TIERS[:, None]
    assert (
        maybe_present[present].all()
        and 0 < maybe_present[:, 0][~present[:, 0]].mean() < 0.01
    )
    assert (
        block.exact_counts(np.arange(len(texts)), np.arange(len(terms))) == counts.T
    ).all()


def test_score_upper_bounds_prune_most_documents(monkeypatch):
    texts = [prose(seed) for seed in range(3_000)]
    rescored = []
    exact_counts = IndexBlock.exact_counts
    block = make_block(texts, 14)
    query_terms = list(count_terms(prose(5, 20)))
    doc_freq = dict(zip(block.terms.to_pylist(), block.n_holders))
    weights = [
        int(1000 * math.log(6_002 / (2 * doc_freq[term] + 1))) for term in query_terms
    ]
    query_group = pa.table(
        {"item_id": [1] * len(query_terms), "term": query_terms, "weight": weights}
    )
    monkeypatch.setattr(
        IndexBlock,
        "exact_counts",
        lambda *args: rescored.extend(args[1]) or exact_counts(*args),
    )
    searcher = lexical_search._Searcher(
        query_group, 10, Bm25Params(), len(texts), int(block.n_terms.sum())
    )
    (hits,) = searcher.search_partition([block.as_row()])
    assert hits["doc_id"][0].as_py() == 5 and len(rescored) < 0.03 * len(texts)


def test_length_normalization_does_not_overflow_on_large_corpus():
    assert Bm25Params().damping(np.array([10**8]), 10**11, 10**14).tolist() == [
        8 * (25 + 75 * 10**5)
    ]
