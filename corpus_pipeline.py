"""Pipeline that converts raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the source table directory.
Every stage except the last preserves its input columns, regardless of their names.
All stages process texts without truncation and return an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from fleetblend.llm.bpe import BpeCodec
from fleetblend.llm.exact_dedup import drop_exact_duplicates
from fleetblend.llm.language_id import filter_by_language_score, train_language_model
from fleetblend.llm.packing import pack
from fleetblend.llm.queries import read_table
from fleetblend.llm.sampling import is_held_out
from fleetblend.llm.secret_scan import redact_secrets
from fleetblend.llm.simhash import drop_near_duplicates
from fleetblend.sources.scratch import ScratchFolder, scratch_scope


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that match none of the corpus languages, including null and empty texts.

    The language model is trained on the ``lang`` labels; rows with a null ``lang`` are still scored.
    If the model learns no languages, every text that contains a letter is kept. Raises ``ValueError``
    if ``lang`` has more than 500 distinct values.
    """
    model = train_language_model(docs.filter(~is_held_out()))
    return (
        filter_by_language_score(docs, model)
        if model.languages
        else docs.filter(col("text").rlike(r"\p{L}"))
    )


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping a single row with the largest id. Null and empty texts are treated as equal."""
    return drop_exact_duplicates(docs)


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Texts without words form one cluster."""
    return drop_near_duplicates(docs)


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars``. No rows are dropped, and null texts remain null."""
    return redact_secrets(docs).withColumn("n_chars", length("text").cast("long"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into 1024-token sequences, with token ids and their checksum.

    A null text encodes to just the end token. Rows are ordered by id (nulls first), then text; duplicates are kept.
    """
    return pack(docs, BpeCodec.from_file()).withColumn("ids_crc32", crc32("token_ids"))


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("simhash_near_dedup", simhash_near_dedup),
    ("secret_scan", secret_scan),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Each output is kept as Parquet until the next is written."""
    docs = read_table(spark, sf_dir)
    scratch_dir = ScratchFolder(spark)
    for _, stage in STAGES:
        previous_dir = scratch_dir
        scratch_dir = ScratchFolder(spark)
        with scratch_scope(spark):
            docs = scratch_dir.store(stage(spark, docs, sf_dir))
        previous_dir.remove()
    return docs
