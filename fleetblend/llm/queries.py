"""Full-table queries for each corpus operator. Each takes a SparkSession and a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import crc32, lower, lpad

from fleetblend.llm import bpe
from fleetblend.llm.best_fit import assign_slots, split_into_pieces
from fleetblend.llm.centroids import cluster, quantize
from fleetblend.llm.exact_dedup import find_exact_duplicates
from fleetblend.llm.html_extraction import (
    generate_synthetic_pages,
    extract_main_text,
    label_by_markup,
    train_extractor,
)
from fleetblend.llm.language_id import identify_languages, train_language_model
from fleetblend.llm.lexical_search import build_index, search
from fleetblend.llm.packing import pack
from fleetblend.llm.sampling import is_held_out
from fleetblend.llm.simhash import find_near_duplicates
from fleetblend.llm.token_counts import count_tokens
from fleetblend.llm.toxicity import score_toxicity, train_toxicity_model
from fleetblend.llm.word_bpe import WordBpeEncoder

EXACT_DEDUP_SQL = """
SELECT doc_id,
       max(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""

_CLUSTERING_ROUND_SQL = """,
assigned_{this} AS MATERIALIZED (
    SELECT vec_id, point, cluster, centroid,
           list_sum([(point[i] - centroid[i]) * (point[i] - centroid[i]) FOR i IN range(1, 65)])::BIGINT AS distance
    FROM points, centroids_{this}
    QUALIFY row_number() OVER (PARTITION BY number ORDER BY distance, cluster) = 1),
means_{this} AS (
    SELECT cluster, list(mean ORDER BY i) AS centroid
    FROM (SELECT cluster, i, sum(point[i]) AS total, count(*) AS n, ((total - (total % n + n) % n) // n)::BIGINT AS mean
          FROM assigned_{this}, range(1, 65) slots(i) GROUP BY cluster, i)
    GROUP BY cluster),
centroids_{next} AS MATERIALIZED (
    SELECT cluster, coalesce(moved.centroid, stayed.centroid) AS centroid
    FROM centroids_{this} stayed LEFT JOIN means_{this} moved USING (cluster))"""

CENTROID_CLUSTERING_SQL = f"""
WITH points AS MATERIALIZED (
    SELECT vec_id, [floor(64 * x::DOUBLE)::BIGINT FOR x IN embedding] AS point,
           row_number() OVER (ORDER BY sha256('1:' || vec_id) NULLS LAST, point) - 1 AS number
    FROM embeddings
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64),
centroids_0 AS (SELECT number::INTEGER AS cluster, point AS centroid FROM points WHERE number < 16)
{"".join(_CLUSTERING_ROUND_SQL.format(this=iteration, next=iteration + 1) for iteration in range(4))}
SELECT vec_id, cluster, distance,
       sum(distance) OVER (PARTITION BY cluster)::BIGINT AS cluster_inertia,
       sum(distance) OVER ()::BIGINT AS inertia,
       sha256(array_to_string(centroid, ',')) AS centroid_sha256
FROM assigned_3
"""

LEXICAL_SEARCH_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT true AS is_document, row_number() OVER () AS number, doc_id AS id, text FROM documents
    UNION ALL SELECT DISTINCT false, 0, item_id, text FROM benchmark),
terms AS MATERIALIZED (
    SELECT is_document, number, id, term, count(*) AS tf
    FROM (SELECT *, unnest(regexp_extract_all(
              translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
              '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM texts)
    GROUP BY ALL),
corpus AS (SELECT count(DISTINCT number) AS n_documents, sum(tf) AS all_terms FROM terms WHERE is_document),
gains AS (
    SELECT number, id AS doc_id, term,
           floor(1000 * ln((2 * n_documents + 2) / (2 * count(*) OVER (PARTITION BY term) + 1)))::BIGINT AS weight,
           25 + 75 * sum(tf) OVER (PARTITION BY number) * n_documents // all_terms AS m,
           weight * (1000000000 * tf // (1000 * tf + 8 * m)) AS gain
    FROM terms, corpus WHERE is_document),
scores AS (
    SELECT asked.id AS item_id, doc_id, sum(tf * gain)::BIGINT AS score
    FROM terms asked JOIN gains USING (term) WHERE NOT is_document
    GROUP BY asked.id, gains.number, doc_id)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id NULLS LAST)::INTEGER AS rank,
       doc_id, score
FROM scores WHERE score > 0
QUALIFY rank <= 10
"""


def read_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicates(read_table(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text with a model trained on synthetic layouts and markup-labelled crawl pages."""
    pages = read_table(spark, data_dir, "pages")
    model = train_extractor(
        generate_synthetic_pages(spark).unionByName(label_by_markup(pages))
    )
    return extract_main_text(pages, model).selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% holdout set."""
    docs = read_table(spark, data_dir).withColumn("held_out", is_held_out())
    model = train_language_model(docs.filter("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the 25% holdout set."""
    docs = read_table(spark, data_dir).withColumn("held_out", is_held_out())
    model = train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out())
    )
    return score_toxicity(docs, model).select(
        "doc_id", "held_out", "score", "predicted"
    )


def packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return each piece's position and token id checksum."""
    pieces = pack(read_table(spark, data_dir), bpe.BpeCodec.from_file())
    return pieces.withColumn("token_ids", crc32("token_ids")).withColumnRenamed(
        "token_ids", "ids_crc32"
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id to keep and the size of each document's exact-duplicate group."""
    groups = find_exact_duplicates(read_table(spark, data_dir))
    return groups.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    codec = bpe.BpeCodec.from_file()
    round_tripped = bpe.decode(bpe.encode(read_table(spark, data_dir), codec), codec)
    return round_tripped.selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's unigram token and pre-token counts, Viterbi log-probability and log-likelihood."""
    counts = count_tokens(read_table(spark, data_dir))
    return counts.select(
        "doc_id", "n_tokens", "n_pre_tokens", "log_probability", "log_likelihood"
    )


def centroid_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's cluster after three k-means iterations, with distances and a centroid digest."""
    clustered = cluster(quantize(read_table(spark, data_dir, "embeddings")))
    digest_sql = (
        "sha2(array_join(CAST(centroid AS array<string>), ','), 256) AS centroid_sha256"
    )
    return clustered.selectExpr(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest_sql
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best-fit pack documents into 2048-token sequences and return each piece's position and token id checksum."""
    pieces = split_into_pieces(read_table(spark, data_dir), WordBpeEncoder())
    return assign_slots(
        pieces.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids")
    )


def lexical_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten matching documents for each benchmark item."""
    return search(
        build_index(read_table(spark, data_dir)),
        read_table(spark, data_dir, "benchmark"),
    )
