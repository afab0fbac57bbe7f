"""Tests for the pipeline stages from raw documents to packed sequences. The test credential is fake."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from tests.compare import to_records
from tests.llm.corpus import make_documents, make_edge_case_rows, prose

STAGES = dict(corpus_pipeline.STAGES)

# IDs of the edge-case rows that each stage drops. For language_id, the last two texts match no trained language.
DROPPED_IDS_BY_STAGE = {
    "language_id": [1, 2, 3, 9, 2**63 - 1],
    "exact_dedup": [1, 5, 6],
    "simhash_near_dedup": [2, 3, 5, 7],
    "secret_scan": [],
}


def test_pipeline_applies_all_stages_end_to_end(spark, tmp_path, tokenizer):
    clean_texts = {doc_id: prose(doc_id, 400) for doc_id in range(30)} | {
        40: prose(40, 5_000)
    }
    dirty_texts = {
        31: "12345 67890",
        32: None,
        33: clean_texts[3],
        41: clean_texts[40] + " anon",
        50: prose(50) + ' password = "hunter22" ' + prose(51),
    }
    unknown_lang_df = make_documents(
        spark, {34: "Все люди рождаются свободными и равными"}, lang=None
    )
    make_documents(spark, clean_texts | dirty_texts).union(unknown_lang_df).coalesce(
        2
    ).write.parquet(f"{tmp_path}/documents.parquet")

    tokens_by_doc: dict[int, list[int]] = {}
    for piece in to_records(
        corpus_pipeline.run(spark, str(tmp_path)).orderBy("sequence_id", "offset")
    ):
        tokens_by_doc.setdefault(piece["doc_id"], []).extend(
            np.frombuffer(piece["token_ids"], "<u4").tolist()
        )
    expected = clean_texts | {
        33: clean_texts[3],
        50: dirty_texts[50].replace("hunter22", "[REDACTED]"),
    }
    del expected[3]
    assert {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in tokens_by_doc.items()
    } == expected


@pytest.mark.parametrize("name", DROPPED_IDS_BY_STAGE)
def test_stage_preserves_schema_and_drops_expected_edge_case_rows(
    spark, odd_docs, name
):
    result_df = STAGES[name](spark, odd_docs, "")
    assert result_df.dtypes == odd_docs.dtypes
    rows = to_records(result_df)
    assert Counter(row["doc_id"] for row in rows) == Counter(
        doc_id for doc_id, _ in make_edge_case_rows()
    ) - Counter(DROPPED_IDS_BY_STAGE[name])
    assert all(
        row["n_chars"] == len(row["text"]) and row["digest"] == "own"
        for row in rows
        if row["text"]
    )


def test_packs_edge_case_rows(spark, odd_docs):
    assert STAGES["packing"](spark, odd_docs, "").filter("start = 0").count() == len(
        make_edge_case_rows()
    )


def test_language_id_without_labels_drops_only_texts_without_letters(spark):
    docs = make_documents(spark, ["word", "123", None], lang=None)
    assert [row.doc_id for row in STAGES["language_id"](spark, docs, "").collect()] == [
        0
    ]


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_empty_input(spark, no_docs, name):
    assert STAGES[name](spark, no_docs, "").isEmpty()
