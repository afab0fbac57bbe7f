"""Fixtures for the tokenizers, the sample documents and the edge-case documents."""

from __future__ import annotations

import pytest
from tokenizers import Tokenizer

from fleetblend.llm.bpe import BpeCodec
from fleetblend.llm.queries import read_table
from fleetblend.llm.vocabulary import resolve_vocabulary_path
from tests.compare import index_by
from tests.llm.corpus import make_documents, make_edge_case_rows, with_clashing_columns


@pytest.fixture(scope="session")
def codec() -> BpeCodec:
    return BpeCodec.from_file()


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(str(resolve_vocabulary_path("byte_bpe_50k.json")))


@pytest.fixture(scope="session")
def sample_docs(spark, sample_dir) -> dict[int, dict]:
    return index_by(read_table(spark, sample_dir), "doc_id")


@pytest.fixture(scope="session")
def odd_docs(spark):
    return with_clashing_columns(make_documents(spark, make_edge_case_rows())).coalesce(
        2
    )


@pytest.fixture(scope="session")
def no_docs(spark):
    return with_clashing_columns(make_documents(spark, []))
