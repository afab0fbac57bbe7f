"""Extract the main text of web pages with a conditional random field (CRF) over their leaf blocks.

The CRF is trained on pages with known main text. Spark parses the pages and labels their blocks, and only
the feature bits of a bounded number of pages are collected to the driver for fitting. Extraction then parses
and decodes each page within its partition, with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, octet_length

from fleetblend.llm.batches import apply_kernel, byte_view, sanitize_text
from fleetblend.llm.crf import ChainModel, LabelledChains, fit_chain_model
from fleetblend.llm.html_blocks import FEATURES, Block, extract_leaf_blocks
from fleetblend.llm.page_layouts import labelled_page
from fleetblend.llm.sampling import class_sizes, sample_key, sample_per_class

_FEATURE_BYTES = (len(FEATURES) + 7) // 8
_CHAINS_SCHEMA = pa.schema({"features": pa.binary(), "labels": pa.binary()})


def extract_main_text(pages: DataFrame, model: ChainModel) -> DataFrame:
    """Add a ``text`` column with the blocks of the full ``html`` that are classified as main text, one per line.

    Character references are decoded, and whitespace within a block is collapsed. Scripts, styles,
    controls and hidden elements are always excluded. A null or empty page, or one without an article,
    yields an empty string, and malformed markup is parsed best-effort. Duplicate rows are processed
    independently, other columns pass through unless overwritten, and empty input produces an empty result.
    """

    def extract_batch(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(html, model) for html in htmls.to_pylist()], pa.string()
        )

    return pages.withColumn(
        "text", apply_kernel(extract_batch, sanitize_text("html"), "string")
    )


def main_text(html: str, model: ChainModel) -> str:
    """Extract the main text of a single page."""
    blocks = extract_leaf_blocks(html)
    return "\n".join(
        block.text
        for block in compress(
            blocks, model.decode(_unpack_features(_pack_features(blocks)))
        )
    )


def train_extractor(
    labelled: DataFrame, max_pages: int = 2_000, max_blocks: int = 1_000
) -> ChainModel:
    """Fit the CRF on up to ``max_pages`` distinct ``(html, main_text)`` rows with at most ``max_blocks`` blocks each.

    A block is labelled as main text if it equals a line of ``main_text``. Rows with a null ``main_text``
    are ignored. If there are no training blocks, the model extracts nothing.
    """
    pages = labelled.filter("main_text IS NOT NULL").select(
        sanitize_text("html"), sanitize_text("main_text")
    )
    chains = pages.toDF("html", "main_text").mapInArrow(
        _label_blocks, "features binary, labels binary"
    )
    valid_chains = chains.filter(
        octet_length("labels").between(1, max_blocks)
    ).distinct()
    sample = (
        valid_chains.orderBy(sample_key("features", "labels"))
        .limit(max_pages)
        .toArrow()
    )
    (features, _), (labels, offsets) = (
        byte_view(sample[name].combine_chunks()) for name in _CHAINS_SCHEMA.names
    )
    return fit_chain_model(
        LabelledChains(_unpack_features(features), labels, np.diff(offsets))
    )


def label_by_markup(pages: DataFrame, max_pages: int = 300) -> DataFrame:
    """Return ``(html, main_text)`` for up to ``max_pages`` pages, sampled by ``page_id`` and labelled from markup.

    The main text is the content of ``<article>`` elements, excluding boilerplate other than a headline.
    It is null for pages without such an element.
    """
    keyed_pages = pages.select(
        "html", lit(0).alias("label"), sample_key("page_id").alias("lot")
    )
    sample = sample_per_class(keyed_pages, class_sizes(keyed_pages), max_pages)
    return sample.select(
        "html",
        apply_kernel(_extract_texts_by_markup, sanitize_text("html"), "string").alias(
            "main_text"
        ),
    )


def generate_synthetic_pages(spark: SparkSession, n_pages: int = 800) -> DataFrame:
    """Generate synthetic ``(html, main_text)`` training rows to cover layouts that lack semantic markup."""

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for seeds in batches:
            yield pa.record_batch(
                list(zip(*map(labelled_page, seeds["id"].to_pylist()))),
                ["html", "main_text"],
            )

    return spark.range(n_pages, numPartitions=4).mapInArrow(
        generate_batches, "html string, main_text string"
    )


def _extract_texts_by_markup(htmls: pa.Array) -> pa.Array:
    def is_main_text(block: Block) -> bool:
        return block.has("declared") or (
            block.has("tag:h1") and block.has("in:article")
        )

    pages = (
        filter(is_main_text, extract_leaf_blocks(html)) for html in htmls.to_pylist()
    )
    return pa.array(
        ["\n".join(block.text for block in blocks) or None for blocks in pages],
        pa.string(),
    )


def _label_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        chains = []
        for page in batch.to_pylist():
            blocks = extract_leaf_blocks(page["html"])
            lines = {" ".join(line.split()) for line in page["main_text"].split("\n")}
            chains.append(
                {
                    "features": _pack_features(blocks),
                    "labels": bytes(block.text in lines for block in blocks),
                }
            )
        yield pa.RecordBatch.from_pylist(chains, _CHAINS_SCHEMA)


def _pack_features(blocks: Sequence[Block]) -> bytes:
    return b"".join(
        block.features.to_bytes(_FEATURE_BYTES, "little") for block in blocks
    )


def _unpack_features(packed: bytes | np.ndarray) -> np.ndarray:
    rows = np.frombuffer(packed, np.uint8).reshape(-1, _FEATURE_BYTES)
    return np.unpackbits(rows, axis=1, count=len(FEATURES), bitorder="little")
