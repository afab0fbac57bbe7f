"""Apply deduplication results computed on key columns to the full rows, without shuffling unaffected texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    isnull,
    row_number,
    struct,
    to_json,
    xxhash64,
)

from fleetblend.llm.batches import unique_column_name, sanitize_text
from fleetblend.operators.relational import join_null_safe
from fleetblend.sources.scratch import materialize, materialize_and_count


def row_hash(docs: DataFrame) -> Column:
    """Hash all columns of a row, as a deterministic tie-breaker between rows with the same id."""
    other_cols = (
        f"`{name.replace('`', '``')}`" for name in docs.columns if name != "text"
    )
    return xxhash64(
        sanitize_text(),
        isnull("text"),
        to_json(struct(*other_cols), {"timeZone": "UTC"}),
    )


def filter_to_survivors(
    docs: DataFrame, all_ids: DataFrame, survivors: DataFrame
) -> DataFrame:
    """Keep one row of ``docs`` per ``(doc_id, row_hash)`` in ``survivors``. ``all_ids`` has one id per row of ``docs``.

    Only ids with a dropped row are joined to the texts. If their materialized size is small enough, Spark
    broadcasts them, and text is shuffled only for ids that have both dropped and surviving rows.
    """
    survivors = materialize(survivors)
    key_col = unique_column_name(docs, "row_key")
    row_num_col = unique_column_name(docs, "place")
    count_deltas = all_ids.selectExpr("doc_id", "1 AS n").union(
        survivors.selectExpr("doc_id", "-1 AS n")
    )
    affected_ids = materialize(
        count_deltas.groupBy("doc_id")
        .agg(F.sum("n").alias("n"))
        .filter("n > 0")
        .select("doc_id")
    )
    doc_id = col("doc_id").cast("long")
    unaffected_docs = docs.join(
        affected_ids.toDF(key_col), doc_id.eqNullSafe(col(key_col)), "left_anti"
    )
    ambiguous_survivors, n_ambiguous = materialize_and_count(
        join_null_safe(survivors, affected_ids, ["doc_id"], "left_semi")
    )
    if not n_ambiguous:
        return unaffected_docs
    survivor_keys = ambiguous_survivors.select(
        concat_ws(" ", "doc_id", "row_hash").alias(key_col)
    )
    matched_docs = docs.withColumn(
        key_col, concat_ws(" ", doc_id, row_hash(docs))
    ).join(survivor_keys, key_col, "left_semi")
    ranked = matched_docs.withColumn(
        row_num_col, row_number().over(Window.partitionBy(key_col).orderBy(key_col))
    )
    return unaffected_docs.unionByName(
        ranked.filter(col(row_num_col) == 1).drop(key_col, row_num_col)
    )
