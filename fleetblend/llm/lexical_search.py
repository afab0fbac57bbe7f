"""Exact top-k BM25 search over an index of bit-sliced Bloom signatures.

The index is built within each partition, in blocks of a few megabytes, and is never shuffled. Queries are sent to
it in groups of bounded size. For each query and block, the weighted sums of the query terms' bit slices give an
upper bound on every document's score. Documents are then scored exactly, highest bound first, until the
bounds fall below the current k-th best score. The signatures therefore affect only pruning, never the result,
and neither frequent terms nor large groups of duplicates cause task skew.

Scores are integers. Given ``N`` documents with at least one term, ``L`` terms in total, and a term with document
frequency ``df``, a document of length ``n`` and term frequency ``tf`` scores, per occurrence in the query::

    floor(1000 ln((2N + 2) / (2df + 1))) * (10^9 tf // (1000 tf + k1_tenths * m))
    m = 100 - b_percent + b_percent * n * N // L
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    regexp_extract_all,
    row_number,
    translate,
    xxhash64,
)

from fleetblend.llm.batches import lengths_to_offsets, slices, sanitize_text
from fleetblend.llm.signatures import (
    BLOCK_SCHEMA,
    TERM_PATTERN,
    IndexBlock,
    term_hashes,
)
from fleetblend.operators.relational import join_null_safe, running_total, union_all
from fleetblend.sources.schemas import BIGINT, struct
from fleetblend.sources.scratch import materialize
from fleetblend.sources.tables import create_empty_df

TERMS_PER_GROUP = 250_000

_HITS_SCHEMA = struct(item_id=BIGINT, doc_id=BIGINT, score=BIGINT)
_TERMS_PER_BATCH = 256


@dataclass(frozen=True)
class Bm25Params:
    """BM25 parameters for term frequency saturation (k1) and document length normalisation (b)."""

    k1_tenths: int = 8
    b_percent: int = 75

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1_tenths must not be negative, and b_percent must lie from 0 to 100"
            )

    def damping(
        self, doc_lengths: np.ndarray, n_documents: int, total_terms: int
    ) -> np.ndarray:
        """Return ``k1_tenths * m`` for each document length. Intermediate values exceed 64 bits on a large corpus."""
        scaled_lengths = (
            doc_lengths.astype(object) * (self.b_percent * n_documents) // total_terms
        )
        return self.k1_tenths * (100 - self.b_percent + scaled_lengths.astype(np.int64))


def build_index(docs: DataFrame, bits_per_term: int = 14) -> DataFrame:
    """Build and materialize the full-text index, with one ``signatures.BLOCK_SCHEMA`` row per few megabytes.

    Only A to Z are lowercased. Null or empty texts have no terms and are skipped. Every other row is indexed as a
    document, even if its ``doc_id`` is null or duplicated. Other columns are ignored.
    """

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offset = 0
            for texts in slices(batch["text"]):
                if block := IndexBlock.of(
                    batch["doc_id"].slice(offset, len(texts)), texts, bits_per_term
                ):
                    yield block.as_row()
                offset += len(texts)

    input_df = docs.select(col("doc_id").cast("long"), sanitize_text()).toDF(
        "doc_id", "text"
    )
    return materialize(input_df.mapInArrow(build_blocks, BLOCK_SCHEMA), large_rows=True)


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    scoring: Bm25Params = Bm25Params(),
    terms_per_group: int = TERMS_PER_GROUP,
) -> DataFrame:
    """Return ``(item_id, rank, doc_id, score)`` for each query's top ``k`` documents with a positive score.

    A query consists of the distinct ``text`` values for one ``item_id``, which may be null. Queries with no
    indexed terms return no rows, and the result is empty if either table is. Ties are broken by ascending
    ``doc_id``, nulls last. The index is scanned once per ``terms_per_group`` distinct query terms.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    n_documents, total_terms = (
        index.selectExpr("explode(n_terms) AS n").agg(count("n"), F.sum("n")).first()
    )
    hits = [
        index.mapInArrow(
            _Searcher(group, k, scoring, n_documents, total_terms).search_partition,
            _HITS_SCHEMA,
        )
        for group in _iter_query_groups(
            materialize(_weight_query_terms(index, queries, n_documents)),
            terms_per_group,
        )
    ]
    rank_window = Window.partitionBy("item_id").orderBy(
        desc("score"), asc_nulls_last("doc_id")
    )
    ranked = union_all(
        hits or [create_empty_df(index.sparkSession, _HITS_SCHEMA)]
    ).withColumn("rank", row_number().over(rank_window))
    return ranked.filter(col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def _weight_query_terms(
    index: DataFrame, queries: DataFrame, n_documents: int
) -> DataFrame:
    """Return ``(item_id, term, weight)`` for indexed terms with a positive weight (IDF times query term frequency)."""
    texts = (
        queries.select(col("item_id").cast("long"), sanitize_text())
        .toDF("item_id", "text")
        .distinct()
    )
    lowercased = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    terms = texts.select(
        "item_id",
        explode(regexp_extract_all(lowercased, lit(TERM_PATTERN), 0)).alias("term"),
    )
    term_counts = materialize(
        terms.groupBy("item_id", "term").agg(count("*").alias("repeats"))
    )
    block_doc_freqs = index.selectExpr(
        "inline(arrays_zip(terms, n_holders)) AS (term, df)"
    )
    doc_freqs = (
        block_doc_freqs.groupBy("term")
        .agg(F.sum("df").alias("df"))
        .join(term_counts, "term", "left_semi")
    )
    weight_expr = (
        f"repeats * floor(1000 * ln({2 * n_documents + 2:d}D / (2 * df + 1))) AS weight"
    )
    return (
        term_counts.join(doc_freqs, "term")
        .selectExpr("item_id", "term", weight_expr)
        .filter("weight > 0")
    )


def _iter_query_groups(terms: DataFrame, terms_per_group: int) -> Iterator[pa.Table]:
    """Iterate over groups of whole queries, each with fewer than ``terms_per_group`` terms excluding one query's."""
    n_groups = -(-terms.count() // terms_per_group)
    if n_groups > 1:
        query_sizes = terms.groupBy("item_id").count()
        bucket = pmod(xxhash64("item_id"), lit(4096))
        end_offsets = running_total(
            query_sizes, [], ["item_id"], bucket, col("count"), "end"
        )
        groups = end_offsets.selectExpr(
            "item_id", f"(end - 1) div {terms_per_group:d} AS group"
        )
        terms = materialize(join_null_safe(terms, groups, ["item_id"]).orderBy("group"))
    groups = (
        terms.filter(col("group") == group_id) if n_groups > 1 else terms
        for group_id in range(n_groups)
    )
    return filter(len, (group.toArrow() for group in groups))


def _tf_saturation(term_freqs: np.ndarray, damping: np.ndarray) -> np.ndarray:
    """Return the score contribution of a term with weight 1. It is non-decreasing in term frequency."""
    return 10**9 * term_freqs // (1000 * term_freqs + damping).clip(1)


class _TopK:
    """The running top ``k`` documents for one query. Documents that score below ``floor`` are rejected."""

    def __init__(self, k: int):
        self.k, self.floor, self.hits = k, 1, []

    def admit(self, doc_ids: list[int | None], scores: list[int]) -> None:
        self.hits += (hit for hit in zip(doc_ids, scores) if hit[1] >= self.floor)
        self.hits.sort(key=lambda hit: (-hit[1], hit[0] is None, hit[0]))
        if len(self.hits) >= self.k:
            self.hits, self.floor = self.hits[: self.k], self.hits[self.k - 1][1]


class _Searcher:
    """Runs a group of queries. Each is a weighted subset of the group's ``terms``, processed in small batches."""

    def __init__(
        self,
        group: pa.Table,
        k: int,
        scoring: Bm25Params,
        n_documents: int,
        total_terms: int,
    ):
        self.k = k
        self.scoring = scoring
        self.corpus = (n_documents, total_terms)
        (rows,) = group.sort_by("item_id").combine_chunks().to_batches()
        items = rows["item_id"].dictionary_encode("encode")
        terms = rows["term"].dictionary_encode()
        self.item_ids = items.dictionary
        self.terms = terms.dictionary
        self.hashes = term_hashes(terms.dictionary)
        self.term = terms.indices.to_numpy()
        self.weight = rows["weight"].to_numpy()
        self.stretches = [
            [
                slice(start, min(start + _TERMS_PER_BATCH, stop))
                for start in range(first, stop, _TERMS_PER_BATCH)
            ]
            for first, stop in pairwise(
                lengths_to_offsets(np.bincount(items.indices)).tolist()
            )
        ]

    def search_partition(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        collectors = [_TopK(self.k) for _ in self.stretches]
        for batch in batches:
            for row_idx in range(len(batch)):
                self._search_block(
                    IndexBlock.from_row(batch.slice(row_idx, 1)), collectors
                )
        item_idx = np.arange(len(collectors)).repeat(
            [len(top_k.hits) for top_k in collectors]
        )
        columns = [
            pa.array(
                [hit[field] for top_k in collectors for hit in top_k.hits], pa.int64()
            )
            for field in (0, 1)
        ]
        yield pa.record_batch(
            [self.item_ids.take(item_idx), *columns], _HITS_SCHEMA.names
        )

    def _search_block(self, block: IndexBlock, collectors: list[_TopK]) -> None:
        damping = self.scoring.damping(block.n_terms, *self.corpus)
        doc_ids = block.doc_ids.to_pylist()
        tier_gains = np.diff(
            _tf_saturation(block.ceilings(), damping), axis=0, prepend=0
        )
        bitmaps = block.may_hold(self.hashes)
        block_term_idx = (
            pc.index_in(self.terms, block.terms).fill_null(-1).to_numpy()[self.term]
        )

        def compute_exact_scores(
            doc_indices: np.ndarray, term_slice: slice
        ) -> np.ndarray:
            in_block = block_term_idx[term_slice] >= 0
            term_freqs = block.exact_counts(
                doc_indices, block_term_idx[term_slice][in_block]
            )
            return (
                _tf_saturation(term_freqs, damping[doc_indices, None])
                @ self.weight[term_slice][in_block]
            )

        for top_k, term_slices in zip(collectors, self.stretches):
            weighted_sums = sum(
                block.weighted_sums(bitmaps[self.term[s]], self.weight[s])
                for s in term_slices
            )
            upper_bounds = (weighted_sums * tier_gains).sum(axis=0)
            candidates = np.flatnonzero(upper_bounds >= top_k.floor)
            batch_size = 2 * self.k
            candidates = candidates[np.argsort(-upper_bounds[candidates])]
            while len(candidates):
                doc_indices, candidates, batch_size = (
                    candidates[:batch_size],
                    candidates[batch_size:],
                    min(2 * batch_size, 4096),
                )
                scores = sum(compute_exact_scores(doc_indices, s) for s in term_slices)
                top_k.admit(
                    [doc_ids[doc_idx] for doc_idx in doc_indices.tolist()],
                    scores.tolist(),
                )
                candidates = candidates[upper_bounds[candidates] >= top_k.floor]
