"""Index blocks with bit-sliced Bloom filter signatures of document terms (Goodwin et al., 2017).

Each term sets a few bits in its document's signature. Signatures are stored transposed: a *slice* is one
machine word holding the same bit for 64 documents, so reading a few words shows which of them may contain a
term. False positives are possible, but false negatives are not. The 64 documents form a *band*. They are of
similar size and share the signature width required by the largest. A term is inserted once for each threshold
in ``TIERS`` that its count reaches, so the signatures also give an upper bound on term frequency.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.types import ArrayType

from fleetblend.llm.batches import byte_view, lengths_to_offsets, ranges, segment_sums
from fleetblend.llm.words import split_on_separators
from fleetblend.models.bootstrap import mix64
from fleetblend.sources.schemas import BIGINTS, BINARY, STRING, struct

# A term is a maximal run of ASCII letters, digits and non-ASCII characters.
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_SEPARATORS = bytes(value for value in range(128) if not chr(value).isalnum())

TIERS = np.array([1, 2, 4, 16])
BLOCK_SCHEMA = struct(
    doc_ids=BIGINTS,
    n_terms=BIGINTS,
    top_counts=BIGINTS,
    band_offsets=BIGINTS,
    slices=BINARY,
    terms=ArrayType(STRING),
    n_holders=BIGINTS,
    cells=BINARY,
    counts=BINARY,
)

_BAND_SIZE = 64
_NUM_PROBES = 4

# A document with a huge vocabulary saturates a signature of this width. Its bounds are then loose but still valid.
_MAX_WIDTH = 1 << 19


class IndexBlock(NamedTuple):
    """An index over a block of documents, with each document's length and maximum term frequency.

    ``terms`` is the block's vocabulary and ``n_holders`` is each term's document frequency. For exact scoring,
    ``counts`` holds the term frequencies of the sorted ``cells``, each encoded as ``doc_idx * len(terms) + term_idx``.
    """

    doc_ids: pa.Array
    n_terms: np.ndarray
    top_counts: np.ndarray
    band_offsets: np.ndarray
    slices: np.ndarray
    terms: pa.Array
    n_holders: np.ndarray
    cells: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(
        cls, doc_ids: pa.Array, texts: pa.Array, bits_per_term: int
    ) -> IndexBlock | None:
        """Build a block from the texts that contain at least one term, or return None if none do."""
        words = split_on_separators(pc.ascii_lower(texts), _SEPARATORS)
        n_terms = np.diff(words.offsets)
        vocab_size = len(words.distinct)
        order = np.argsort(-n_terms, kind="stable")[: np.count_nonzero(n_terms)]
        if not len(order):
            return None
        position = np.zeros(len(texts), np.int64)
        position[order] = np.arange(len(order))
        cells, counts = np.unique(
            position.repeat(n_terms) * vocab_size + words.index, return_counts=True
        )
        doc_idx, term_idx = np.divmod(cells, vocab_size)
        max_counts = np.maximum.reduceat(
            counts, lengths_to_offsets(np.bincount(doc_idx))[:-1]
        )
        signatures = _build_signatures(
            doc_idx, term_hashes(words.distinct)[term_idx], counts, bits_per_term
        )
        vocabulary = words.distinct.cast(pa.string()), np.bincount(term_idx)
        return cls(
            doc_ids.take(order),
            n_terms[order],
            max_counts,
            *signatures,
            *vocabulary,
            cells,
            counts,
        )

    @classmethod
    def from_row(cls, row: pa.RecordBatch) -> IndexBlock:
        """Deserialize a block from a row produced by ``as_row``."""
        list_fields = {
            field.name: row[field.name][0].values
            for field in BLOCK_SCHEMA
            if field.dataType != BINARY
        }
        fields = {
            name: values if name in ("doc_ids", "terms") else values.to_numpy()
            for name, values in list_fields.items()
        }
        for name in ("cells", "counts"):
            packed = row[name][0].as_buffer()
            fields[name] = np.frombuffer(
                packed, f"<u{len(packed) // fields['n_holders'].sum()}"
            ).astype(np.int64)
        return cls(slices=np.frombuffer(row["slices"][0].as_py(), np.uint64), **fields)

    def as_row(self) -> pa.RecordBatch:
        """Serialize to one ``BLOCK_SCHEMA`` row, storing cells and counts in the smallest dtype that fits."""

        def serialize_field(name: str, values: np.ndarray | pa.Array) -> pa.Array:
            if BLOCK_SCHEMA[name].dataType != BINARY:
                return pa.ListArray.from_arrays([0, len(values)], values)
            dtype = (
                values.dtype
                if name == "slices"
                else np.min_scalar_type(values.max()).newbyteorder("<")
            )
            return pa.array([values.astype(dtype).tobytes()])

        return pa.record_batch(
            {
                name: serialize_field(name, values)
                for name, values in self._asdict().items()
            }
        )

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Return a bitmap per term and tier of the documents whose term frequency may reach that tier."""
        starts = self.band_offsets[:-1]
        widths = np.diff(self.band_offsets)
        bitmaps = np.full((len(hashes), len(TIERS), len(widths)), ~np.uint64(0))
        for tier in range(len(TIERS)):
            for bit in _probe_positions(hashes[:, None], tier, widths):
                bitmaps[:, tier] &= self.slices[starts + bit]
        return np.bitwise_and.accumulate(bitmaps, axis=1).view(np.uint8)

    def weighted_sums(self, bitmaps: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """For each tier and document, sum the weights of the terms whose bitmap includes the document."""
        bits = np.unpackbits(bitmaps, axis=2, count=len(self.n_terms)).reshape(
            len(weights), -1
        )
        # Doubles represent these integers exactly and make the matrix multiplication much faster.
        return (
            (weights.astype(float) @ bits.astype(float))
            .astype(np.int64)
            .reshape(len(TIERS), -1)
        )

    def ceilings(self) -> np.ndarray:
        """For each tier and document, return an upper bound on the frequency of a term that reaches no higher tier."""
        return np.minimum(
            np.append(TIERS[1:] - 1, self.top_counts.max())[:, None], self.top_counts
        )

    def exact_counts(self, doc_idx: np.ndarray, term_idx: np.ndarray) -> np.ndarray:
        """Return the exact term frequency matrix for the given document and term indices in this block."""
        query_cells = doc_idx[:, None] * len(self.terms) + term_idx
        positions = np.searchsorted(self.cells, query_cells)
        return self.counts.take(positions, mode="clip") * (
            self.cells.take(positions, mode="clip") == query_cells
        )


def term_hashes(terms: pa.Array) -> np.ndarray:
    """Hash each term by summing the hashes of its (position, byte) pairs."""
    data, offsets = byte_view(terms)
    return segment_sums(
        mix64(ranges(0 * offsets[1:], np.diff(offsets)) << 8 | data), offsets
    )


def _build_signatures(
    doc_idx: np.ndarray, hashes: np.ndarray, counts: np.ndarray, bits_per_term: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build the bit-sliced signatures and return ``(band_offsets, slices)``."""
    n_insertions = np.bincount(doc_idx, np.searchsorted(TIERS, counts, "right")).astype(
        np.int64
    )
    widths = (
        np.maximum.reduceat(n_insertions, np.arange(0, len(n_insertions), _BAND_SIZE))
        * bits_per_term
    ).clip(1, _MAX_WIDTH)
    band_offsets = lengths_to_offsets(widths)
    bits = np.zeros(band_offsets[-1] * _BAND_SIZE, bool)
    for tier, min_count in enumerate(TIERS):
        in_tier = np.flatnonzero(counts >= min_count)
        doc_idx = doc_idx[in_tier]
        hashes = hashes[in_tier]
        counts = counts[in_tier]
        band, idx_in_band = np.divmod(doc_idx, _BAND_SIZE)
        base_offset = band_offsets[band] * _BAND_SIZE + idx_in_band
        for bit in _probe_positions(hashes, tier, widths[band]):
            bits[base_offset + bit * _BAND_SIZE] = True
    return band_offsets, np.packbits(bits).view(np.uint64)


def _probe_positions(
    hashes: np.ndarray, tier: int, widths: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the terms' bit positions for a tier in signatures of the given widths, using double hashing."""
    key = mix64(hashes + np.uint64(tier))
    probe_hash = (key >> 32).astype(np.uint32)
    step = key.astype(np.uint32)
    for _ in range(_NUM_PROBES):
        yield probe_hash * widths >> 32
        probe_hash += step
