"""Near-duplicate detection with SimHash (Charikar, 2002), using a range join on bit counts.

Each fingerprint is split into segments whose popcounts map it to a point on an integer grid.
Flipping a bit moves that point by at most one step, so the Manhattan distance between two points is a lower
bound on their Hamming distance. Two points within the radius both expand to a cell midway between them, which
turns the range join into an equi-join on cells. Candidate pairs are then verified by exact Hamming distance.

Fingerprints are deduplicated first, so any number of exact duplicates maps to one point. With two-bit
segments, two unrelated fingerprints become a candidate pair with a probability of about 2e-11.

Fingerprint tables use sort-merge joins. They grow with the corpus and are so narrow that a table small
enough on disk for Spark to broadcast takes hundreds of megabytes as a hash table.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    expr,
    lit,
    shiftleft,
    shiftrightunsigned,
    struct,
    try_subtract,
)

from fleetblend.llm.batches import apply_kernel, sanitize_text
from fleetblend.llm.components import connected_components
from fleetblend.llm.survivors import filter_to_survivors, row_hash
from fleetblend.sources.scratch import materialize

_HASH_SEED = 42
_SHINGLES_PER_BATCH = 2**15


@dataclass(frozen=True)
class SimHashConfig:
    """SimHash settings. Texts are near duplicates if their fingerprints differ in at most ``max_distance`` bits.

    ``segment_bits`` only affects performance: wider segments shuffle fewer rows but verify more pairs.
    """

    shingle_words: int = 3
    max_distance: int = 2
    segment_bits: int = 2

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or self.max_distance < 0
            or self.segment_bits not in (2, 4, 8, 16)
        ):
            raise ValueError(
                "shingles need a word, the distance cannot be negative, and segments have 2 to 16 bits"
            )


def find_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` per row, labelling each connected component by its smallest id.

    Texts are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than a shingle is
    treated as one shingle. A null text or one without words has fingerprint 0 and is matched like any other.
    Texts may be of any length. ``component_id`` is null only if every id in the component is null.
    Duplicate rows are all returned, other columns are ignored, and empty input gives empty output.
    """
    fingerprints = materialize(
        docs.select(
            col("doc_id").cast("long"), _fingerprint(config).alias("fingerprint")
        )
    )
    members = materialize(_find_components(fingerprints, "doc_id", config))
    component_ids = materialize(
        members.groupBy("leader").agg(F.min("first").alias("component_id"))
    )
    # Spark can split skewed keys in a join of materialized tables, but not in a join with an aggregate.
    components = members.join(component_ids.hint("merge"), "leader")
    return fingerprints.join(components.hint("merge"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each component found by ``find_near_duplicates``.

    The row with the smallest id is kept. Null ids sort last, and ties are broken by a hash of all columns.
    """
    doc_id = col("doc_id").cast("long")
    sort_key = struct(
        doc_id.isNull().alias("is_last"),
        doc_id.alias("doc_id"),
        row_hash(docs).alias("row_hash"),
    )
    fingerprints = materialize(
        docs.select(sort_key.alias("rank"), _fingerprint(config).alias("fingerprint"))
    )
    survivors = (
        _find_components(fingerprints, "rank", config)
        .groupBy("leader")
        .agg(F.min("first").alias("rank"))
    )
    return filter_to_survivors(
        docs,
        fingerprints.select("rank.doc_id"),
        survivors.select("rank.doc_id", "rank.row_hash"),
    )


def find_near_pairs(
    fingerprints: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return each pair ``(a, b)``, ``a < b``, of distinct ``fingerprint`` values within ``max_distance`` exactly once.

    A pair may match in several cells. To avoid duplicates, it is kept only in the cell of its midpoint
    fingerprint, which is ``a`` with the lowest of the differing bits flipped.
    """
    left_radius = (config.max_distance + 1) // 2
    right_radius = config.max_distance // 2
    left_cells = _expand_to_nearby_cells(fingerprints, left_radius, config.segment_bits)
    right_cells = (
        left_cells
        if right_radius == left_radius
        else _expand_to_nearby_cells(fingerprints, right_radius, config.segment_bits)
    )
    remaining_bits = diff_bits = col("a").bitwiseXOR(col("b"))
    for _ in range(left_radius):
        remaining_bits = remaining_bits.bitwiseAND(
            coalesce(try_subtract(remaining_bits, lit(1)), lit(0))
        )
    is_midpoint = col("cell") == _grid_cell(
        col("b").bitwiseXOR(remaining_bits), config.segment_bits
    )
    # Force a sort-merge join: Spark estimates the exploded cells at their input's size and would broadcast them.
    candidates = (
        left_cells.toDF("cell", "a")
        .join(right_cells.toDF("cell", "b").hint("merge"), "cell")
        .filter("a < b")
    )
    return candidates.filter(
        (bit_count(diff_bits) <= config.max_distance) & is_midpoint
    ).select("a", "b")


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute a signed 64-bit fingerprint from the bits set in more than half of the shingles' XXH64 hashes."""
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return (
        np.packbits(2 * bit_counts > len(words) - shingle_size + 1).view("<i8").item()
    )


def _fingerprint(config: SimHashConfig) -> Column:
    hash_text = partial(simhash, shingle_words=config.shingle_words)
    text_bytes = sanitize_text().cast("binary")
    return apply_kernel(
        lambda texts: pa.array(map(hash_text, texts.to_pylist()), pa.int64()),
        text_bytes,
        "long",
    )


def _find_components(
    fingerprints: DataFrame, key_col: str, config: SimHashConfig
) -> DataFrame:
    """Return each distinct fingerprint with its minimum key (``first``) and component representative (``leader``)."""
    vertices = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(key_col).alias("first"))
    )
    components = (
        connected_components(find_near_pairs(vertices, config))
        .toDF("fingerprint", "leader")
        .hint("merge")
    )
    return vertices.join(components, "fingerprint", "left").withColumn(
        "leader", coalesce("leader", "fingerprint")
    )


def _grid_cell(fingerprint: Column, segment_bits: int) -> Column:
    """Replace each segment of the fingerprint with its popcount by summing adjacent counts pairwise."""

    def split_halves(counts: Column, width: int) -> tuple[Column, Column]:
        low_mask = lit((2**64 - 1) // (2**width + 1))
        return counts.bitwiseAND(low_mask), shiftrightunsigned(
            counts, width
        ).bitwiseAND(low_mask)

    # Compute the sum and carry separately, since a carry into the sign bit would overflow.
    low, high = split_halves(fingerprint, 1)
    cell = low.bitwiseXOR(high).bitwiseOR(shiftleft(low.bitwiseAND(high), 1))
    for level in range(1, segment_bits.bit_length() - 1):
        low, high = split_halves(cell, 2**level)
        cell = low + high
    return cell


def _expand_to_nearby_cells(
    fingerprints: DataFrame, radius: int, segment_bits: int
) -> DataFrame:
    """Return one ``(cell, fingerprint)`` row per grid cell within Manhattan distance ``radius`` of each fingerprint.

    Move ``2s`` decrements the count of segment ``s``, move ``2s + 1`` increments it, and move -1 ends a path.
    Paths visit segments in ascending order, so each cell is reached by exactly one path.
    """
    origin_cell = _grid_cell(col("fingerprint"), segment_bits)
    cells = fingerprints.select(
        origin_cell.alias("cell"), "fingerprint", lit(-2).alias("last_move")
    )
    shift = f"int(move div 2) * {segment_bits}"
    count = f"(shiftright(cell, {shift}) & {(1 << segment_bits) - 1}L)"
    new_count = f"({count} + move % 2 * 2 - 1)"
    extends_path = (
        "last_move != -1 AND (move = last_move OR move div 2 > last_move div 2)"
    )
    for _ in range(radius):
        cells = (
            cells.withColumn(
                "move", expr(f"explode(sequence(-1, {2 * 64 // segment_bits - 1}))")
            )
            .filter(
                f"move < 0 OR {extends_path} AND {new_count} BETWEEN 0 AND {segment_bits}"
            )
            .selectExpr(
                f"IF(move < 0, cell, cell ^ shiftleft({count} ^ {new_count}, {shift})) AS cell",
                "fingerprint",
                "move AS last_move",
            )
        )
    return cells.drop("last_move")
