"""Compare each document's Lempel-Ziv fingerprint with those of the next document and of a revised text.

Adjacent documents are mostly unrelated, so their similarity is a chance baseline for the revision's similarity.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, get, lit, struct

from fleetblend.llm.batches import sanitize_text
from fleetblend.llm.id_ranges import (
    RANGE_BYTES,
    RangePlan,
    repartition_round_robin,
    plan_ranges,
    range_by_checksum,
    isolate_skewed_ids,
    starts_array,
)
from fleetblend.llm.lz_fingerprints import fingerprint, jaccard_similarity
from fleetblend.sources.scratch import materialize

_SORT_COLUMNS = ["doc_id", "checksum", "text"]


def compare_with_next(docs: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Return each row's ``doc_id``, ``text``, ``fingerprint``, ``next_text`` by id, and similarity ``near_next``.

    The last document wraps around to the first, so a single document is paired with itself. Null ids sort first. Rows
    that share an id, including duplicates, sort by text CRC-32 and then text, so a skewed id can be split across tasks.
    Null texts are treated as empty, other columns are ignored, and empty input returns no rows.
    """
    sorted_df = _partition_with_overlap(docs, range_bytes).withColumn(
        "fingerprint", fingerprint("text")
    )
    pair_schema = (
        f"{sorted_df.schema.toDDL()}, next_text string, next_fingerprint array<long>"
    )
    similarity = jaccard_similarity("fingerprint", "next_fingerprint").alias(
        "near_next"
    )
    # A window would shuffle the texts again, since Spark loses partitioning information at the fingerprint UDF.
    pairs_df = sorted_df.mapInArrow(_pair_neighbours, pair_schema).filter(
        "NOT is_borrowed"
    )
    return pairs_df.select("doc_id", "text", "fingerprint", "next_text", similarity)


def compare_with_revision(docs: DataFrame, revision_col: str) -> DataFrame:
    """Add ``<revision_col>_fingerprint`` and its similarity to the existing ``fingerprint``, ``near_<revision_col>``.

    Null revision texts are treated as empty, and a null ``fingerprint`` gives a null similarity. Does not shuffle.
    """
    fingerprint_col = f"{revision_col}_fingerprint"
    fingerprinted_df = docs.withColumn(fingerprint_col, fingerprint(revision_col))
    return fingerprinted_df.withColumn(
        f"near_{revision_col}", jaccard_similarity("fingerprint", fingerprint_col)
    )


def _partition_with_overlap(docs: DataFrame, range_bytes: int) -> DataFrame:
    """Shuffle the texts once into sorted id ranges, each ending with a copy of the next range's first row."""
    input_df = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    plan = isolate_skewed_ids(docs, plan_ranges(docs, range_bytes))
    keyed_df = input_df.withColumn("checksum", crc32("text"))
    keyed_df = keyed_df.withColumn(
        "id_range", range_by_checksum(col("doc_id"), col("checksum"), plan.starts)
    )
    partitioned_df = repartition_round_robin(
        keyed_df.withColumn("is_borrowed", lit(False)).unionByName(
            _get_boundary_rows(keyed_df, plan)
        ),
        plan,
    )
    return partitioned_df.sortWithinPartitions(
        "id_range", "is_borrowed", *_SORT_COLUMNS
    ).drop("checksum")


def _get_boundary_rows(keyed_df: DataFrame, plan: RangePlan) -> DataFrame:
    """Return each range's first row, reassigned to the previous non-empty range. Skewed ids can leave ranges empty."""
    min_doc_id = keyed_df.agg(F.min(struct("doc_id"))["doc_id"]).first()[0]
    candidates_df = keyed_df.filter(
        col("doc_id").eqNullSafe(
            get(starts_array([min_doc_id, *plan.starts]), "id_range")
        )
    )
    first_rows_df = materialize(
        candidates_df.groupBy("id_range").agg(
            F.min(struct(*_SORT_COLUMNS)).alias("first")
        ),
        large_rows=True,
    )
    # Safe to collect: the number of ranges is bounded regardless of corpus size.
    nonempty_ranges = sorted(
        range_id for (range_id,) in first_rows_df.select("id_range").collect()
    )
    predecessors = dict(
        zip(nonempty_ranges, nonempty_ranges[-1:] + nonempty_ranges[:-1])
    )
    target_range = get(
        starts_array(
            [predecessors.get(range_id) for range_id in range(len(plan.starts) + 1)]
        ),
        "id_range",
    )
    return first_rows_df.select(
        target_range.cast("int").alias("id_range"),
        "first.*",
        lit(True).alias("is_borrowed"),
    )


def _pair_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    carryover = []
    for batch in batches:
        rows = pa.concat_batches([*carryover, batch])
        carryover = [rows[-1:]]
        with_next_text = rows[:-1].append_column("next_text", rows["text"][1:])
        yield with_next_text.append_column("next_fingerprint", rows["fingerprint"][1:])
