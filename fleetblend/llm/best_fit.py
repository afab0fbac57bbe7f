"""Best-fit packing of documents into training sequences, splitting only oversized ones (Ding et al., 2024).

Best-fit decreasing treats pieces of equal length as interchangeable, so it runs on the length histogram
(Krell et al., 2021), whose size depends on the sequence capacity rather than the corpus. The result is a
plan of slots for each length. Pieces are then ranked within their length and joined to their slots by
rank. They are shuffled once, into buckets of bounded size, however skewed the lengths are.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    monotonically_increasing_id,
    pmod,
    row_number,
    xxhash64,
)

from fleetblend.llm.batches import (
    binary_array,
    unique_column_name,
    ranges,
    slices,
    sanitize_text,
)
from fleetblend.sources.schemas import BIGINT, BINARY, INT, struct
from fleetblend.sources.scratch import materialize

CAPACITY = 2048
BUCKET_ROWS = 200_000
PIECES_SCHEMA = struct(
    doc_id=BIGINT, piece=INT, start=BIGINT, length=BIGINT, token_ids=BINARY
)

# The plan for the default capacity always has fewer rows than this.
_MAX_BROADCAST_ROWS = 600_000


class Encoder(Protocol):
    """Tokenizer interface implemented by ``WordBpeEncoder`` and ``BpeCodec``."""

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the offsets that delimit each text."""


class SlotRange(NamedTuple):
    """Slots for ``n_pieces`` pieces of the same ``length``, assigned to consecutive ranks from ``first_rank``.

    Each sequence from ``first_sequence`` onward holds ``per_sequence`` adjacent slots, starting at ``first_offset``.
    """

    length: int
    first_rank: int
    n_pieces: int
    per_sequence: int
    first_sequence: int
    first_offset: int


def pack_best_fit(
    docs_df: DataFrame, encoder: Encoder, capacity: int = CAPACITY, eos_id: int = 0
) -> DataFrame:
    """Split documents into pieces and pack them into sequences. See ``split_into_pieces`` and ``assign_slots``."""
    return assign_slots(split_into_pieces(docs_df, encoder, capacity, eos_id), capacity)


def split_into_pieces(
    docs_df: DataFrame, encoder: Encoder, capacity: int = CAPACITY, eos_id: int = 0
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split it into ``PIECES_SCHEMA`` rows of up to ``capacity`` ids.

    Null or empty text yields only ``eos_id``. Every row counts as a document, even if its ``doc_id`` is null or
    duplicated. Other columns are ignored, and empty input yields no pieces.
    """

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_offset = 0
            for texts in slices(batch["text"]):
                ids, offsets = encoder.encode(texts)
                ids = np.insert(ids, offsets[1:], eos_id)
                offsets = offsets + np.arange(len(offsets))
                n_pieces = -(-np.diff(offsets) // capacity)
                doc_idx = np.arange(len(texts)).repeat(n_pieces)
                piece = ranges(0 * n_pieces, n_pieces)
                bounds = np.append(offsets[doc_idx] + piece * capacity, len(ids))
                columns = [
                    batch["doc_id"].take(row_offset + doc_idx),
                    piece.astype(np.int32),
                    piece * capacity,
                    np.diff(bounds),
                ]
                yield pa.record_batch(
                    [*columns, binary_array(ids, bounds).cast(pa.binary())],
                    PIECES_SCHEMA.names,
                )
                row_offset += len(texts)

    return (
        docs_df.select(col("doc_id").cast("long"), sanitize_text())
        .toDF("doc_id", "text")
        .mapInArrow(split_batches, PIECES_SCHEMA)
    )


def assign_slots(
    pieces_df: DataFrame, capacity: int = CAPACITY, lane_rows: int = BUCKET_ROWS
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``doc_id``, a ``piece`` and a ``length`` of 1 to ``capacity``.

    Sequences are numbered and filled from 0 without gaps. Pieces of equal length are ordered by a hash of
    ``(doc_id, piece)``, so row order and partitioning only affect rows that share that key. Duplicate rows
    each get a slot, other columns pass through unless overwritten, and empty input yields empty output.
    """
    spark = pieces_df.sparkSession
    row_id_col = unique_column_name(pieces_df, "place")
    indexed_df = materialize(
        pieces_df.withColumn(row_id_col, monotonically_increasing_id())
    )
    histogram = dict(indexed_df.groupBy("length").count().limit(capacity + 1).collect())
    if not all(length is not None and 1 <= length <= capacity for length in histogram):
        raise ValueError(f"every piece needs a length from 1 to {capacity}")

    nested_df = indexed_df.select(
        F.struct("*").dropFields(row_id_col), col("length").cast("long"), row_id_col
    )
    ranked_df = _rank_within_length(
        nested_df.toDF("row", "length", "place"), histogram, lane_rows
    )
    assigned_df = _join_slots(
        spark, ranked_df, plan_slots(histogram, capacity)
    ).selectExpr(
        "row",
        "first_sequence + (rank - first_rank) div per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS offset",
    )
    output_row = (
        col("row")
        .withField("sequence_id", col("sequence_id"))
        .withField("offset", col("offset"))
    )
    return assigned_df.select(output_row.alias("row")).select("row.*")


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[SlotRange]:
    """Run best-fit decreasing on a length histogram, placing each piece in the fullest sequence that fits it.

    Sequences with the same layout form a group, and each step fills a whole group. Each length splits at most
    two groups, so the number of steps is bounded by the capacity alone.
    """
    slots = []
    groups = [(capacity, 0, sum(histogram.values()))]
    for length, count in sorted(histogram.items(), reverse=True):
        rank = 0
        while rank < count:
            free_space, first_seq, n_sequences = groups.pop(
                bisect_left(groups, (length,))
            )
            per_sequence = min(free_space // length, count - rank)
            n_used = min(n_sequences, (count - rank) // per_sequence)
            slots.append(
                SlotRange(
                    length,
                    rank,
                    n_used * per_sequence,
                    per_sequence,
                    first_seq,
                    capacity - free_space,
                )
            )
            insort(groups, (free_space - per_sequence * length, first_seq, n_used))
            if n_used < n_sequences:
                insort(groups, (free_space, first_seq + n_used, n_sequences - n_used))
            rank += n_used * per_sequence
    return slots


def _rank_within_length(
    df: DataFrame, histogram: Mapping[int, int], lane_rows: int
) -> DataFrame:
    """Add a zero-based ``rank`` within each length. Rows are hashed into buckets (``lane``) to bound each sort."""
    bucket_counts = [
        (length, -(-count // lane_rows)) for length, count in histogram.items()
    ]
    df = df.join(
        _create_lookup_table(df.sparkSession, bucket_counts, ["length", "n_lanes"]),
        "length",
    )
    bucket_keys = ["length", "lane"]
    # Only duplicate keys can skew a bucket. In that case, fall back to hashing the unique row id (``place``).
    for hash_cols in (["row.doc_id", "row.piece"], ["place"]):
        bucketed_df = df.withColumn("lane", pmod(xxhash64(*hash_cols), "n_lanes"))
        sizes_df = materialize(bucketed_df.groupBy(*bucket_keys).count())
        if (
            max(histogram.values(), default=0) <= lane_rows
            or sizes_df.filter(col("count") > 3 * lane_rows).isEmpty()
        ):
            break
    bucket_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - col("count")
    local_rank = (
        row_number().over(
            Window.partitionBy(*bucket_keys).orderBy(xxhash64(*hash_cols), "place")
        )
        - 1
    )
    numbered_df = bucketed_df.withColumn("in_lane", local_rank).join(
        sizes_df.select(*bucket_keys, bucket_offset.alias("before")), bucket_keys
    )
    return numbered_df.selectExpr("row", "length", "before + in_lane AS rank")


def _join_slots(
    spark: SparkSession, ranked_df: DataFrame, plan: list[SlotRange]
) -> DataFrame:
    """Range-join rows to slots on binned ranks. With one bin per plan entry, a row averages two candidates."""
    n_entries = Counter(slots.length for slots in plan)
    n_pieces = Counter()
    for slots in plan:
        n_pieces[slots.length] += slots.n_pieces
    strides = {length: -(-n_pieces[length] // n) for length, n in n_entries.items()}
    entries = [
        (*slots, bin_id)
        for slots, stride in ((slots, strides[slots.length]) for slots in plan)
        for bin_id in range(
            slots.first_rank // stride,
            (slots.first_rank + slots.n_pieces - 1) // stride + 1,
        )
    ]
    return (
        ranked_df.join(
            _create_lookup_table(spark, list(strides.items()), ["length", "stride"]),
            "length",
        )
        .withColumn("stretch", expr("rank div stride"))
        .join(
            _create_lookup_table(spark, entries, [*SlotRange._fields, "stretch"]),
            ["length", "stretch"],
        )
        .filter("rank - first_rank BETWEEN 0 AND n_pieces - 1")
    )


def _create_lookup_table(
    spark: SparkSession, rows: list[tuple], columns: list[str]
) -> DataFrame:
    lookup_df = spark.createDataFrame(
        pa.table(list(np.array(rows, np.int64).reshape(-1, len(columns)).T), columns)
    )
    return broadcast(lookup_df) if len(rows) <= _MAX_BROADCAST_ROWS else lookup_df
