"""Small synthetic corpora for the tests."""

from __future__ import annotations

import random
import zlib

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.odd_fleet import frame

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Syllables of three synthetic languages.
SYLLABLES = {
    "aa": "th er an ing on re st ou ly ed".split(),
    "bb": "sch ein ung ach lich keit ü ß pf tz".split(),
    "cc": "ción os ado ñ que mente rr ll í ja".split(),
}

# Names that the operators use for their output and intermediate columns.
CLASHING_NAMES = (
    "a b block cell component_id decoded digest digest_ fingerprint first group_size held_out id_range keep_id kept "
    "label lang_pred leader length lot n_tokens offset Place predicted row_key score secrets start token_ids winner"
).split()


def prose(seed: int, n_words: int = 80, lang: str = "aa") -> str:
    """Generate random sentences in a synthetic language."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
    ).strip()


def make_documents(
    spark: SparkSession, texts: list | dict, lang: str | None = "aa"
) -> DataFrame:
    """Build a documents DataFrame. Ids start at 0 unless ``texts`` holds ``(doc_id, text)`` pairs or is keyed by id."""
    pairs = texts.items() if isinstance(texts, dict) else texts
    pairs = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(pairs)
    ]
    return frame(
        spark,
        DOCUMENTS_SCHEMA,
        [
            (doc_id, text, lang, None, len(text) if text else None)
            for doc_id, text in pairs
        ],
    )


def held_out(doc_id: int) -> bool:
    """Return whether the document is in the holdout set, which is excluded from all training."""
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def make_edge_case_rows() -> list[tuple]:
    """Return rows with null and empty texts, a null id, a duplicate row, a duplicate id, ties, a long text and a long word."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (None, prose(1)),
        (5, prose(2)),
        (5, prose(2)),
        (6, prose(3)),
        (6, prose(4)),
        (7, prose(3)),
        (-(2**63), prose(5, 60_000)),
        (2**63 - 1, "ab" * 20_000),
        (9, "\x00😀 漢字 <|endoftext|>it's 12"),
    ]


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    """Add a string column for each of the ``CLASHING_NAMES``, plus one whose name needs quoting."""
    return docs.withColumns(
        {name: lit("own") for name in [*CLASHING_NAMES, "odd.name"]}
    )


def run_corpus_sql(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB, with the corpus tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings", "benchmark"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(sql).to_arrow_table()
