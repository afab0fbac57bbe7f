"""Pack documents into training sequences in order, using minimum-cost cut points.

Documents are ordered by ``doc_id``. Dynamic programming selects the cuts that minimise the unused token
slots across all sequences plus a penalty for each cut within a document. The corpus is shuffled
once into id ranges, and each range is encoded and solved exactly in blocks of a few megabytes.
Each block ends its last sequence early, which wastes about 0.1% of slots. A sequence whose length is
a power of two needs no padding, but it still occupies a row in a batch and so has the same cost as any other.
"""

from __future__ import annotations

import math
import re
from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    when,
)

from fleetblend.llm.batches import SLICE_BYTES, binary_array, byte_view, ranges
from fleetblend.llm.bpe import TOKEN_ID, BpeCodec
from fleetblend.llm.id_ranges import RANGE_BYTES, partition_by_id_range
from fleetblend.models.arrow import combine_batches, iter_sorted_groups
from fleetblend.sources.schemas import BIGINT, BINARY, struct

PIECES_SCHEMA = struct(
    doc_id=BIGINT,
    start=BIGINT,
    length=BIGINT,
    token_ids=BINARY,
    doc_tokens=BIGINT,
    sequence_id=BIGINT,
    offset=BIGINT,
)

# Tokens that end a sentence only when followed by a space, and tokens that always end one.
_SENTENCE_END = re.compile(r"""[.!?…]["')\]”»]*\Z""")
_UNAMBIGUOUS_SENTENCE_END = re.compile(r"[\n。！？]\Z")


@dataclass(frozen=True)
class PackingConfig:
    """Sequence settings and cut penalties, measured in padding tokens. Cuts between documents have no penalty.

    By default, only sentences longer than a sequence can be cut mid-sentence, every ``inner_step`` tokens and at the
    higher ``inner_penalty``. To reduce padding at the cost of splitting more sentences, set ``long_sentence``:
    any sentence with more tokens than that can be cut the same way.
    """

    length: int = 1024
    end_id: int = 0
    sentence_penalty: int = 8
    inner_penalty: int = 48
    inner_step: int = 16
    long_sentence: float = math.inf

    def __post_init__(self) -> None:
        if min(self.length, self.long_sentence, self.inner_step) < 1:
            raise ValueError("length, long_sentence and inner_step must be positive")


def pack(
    docs: DataFrame,
    codec: BpeCodec,
    config: PackingConfig = PackingConfig(),
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Pack documents and return one ``PIECES_SCHEMA`` row per piece, the part of a document within one sequence.

    A document is encoded as its token ids plus ``config.end_id``, ``doc_tokens`` in total. A piece contains ``length``
    of these tokens beginning at ``start`` and is placed at ``offset`` in its sequence. Sequence ids increase in
    document order but are not consecutive. The result does not depend on row order or partitioning.

    Null or empty texts encode to just the end id, and long texts span multiple sequences. Rows with a null
    ``doc_id`` sort first. Rows that share an id, including duplicates, are all packed, ordered by
    text; if they fill several ranges, they are first distributed across those ranges. Other columns are
    ignored, and empty input returns no rows.
    """
    return partition_by_id_range(docs, range_bytes).mapInArrow(
        _Packer(codec, config).pack_partition, PIECES_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, length: int = PackingConfig.length, pad_id: int = 0
) -> DataFrame:
    """Return ``(sequence_id, n_tokens, token_ids)``, padded to ``length`` unless ``n_tokens`` is a power of two."""
    sorted_token_ids = sort_array(collect_list(F.struct("offset", "token_ids")))[
        "token_ids"
    ]
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        aggregate(sorted_token_ids, lit(b""), lambda acc, x: concat(acc, x)).alias(
            "token_ids"
        ),
    )
    padded_length = (
        when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(length).cast("int")
    )
    padding = lit(np.array(pad_id, TOKEN_ID).tobytes())
    return sequences.withColumn(
        "token_ids", rpad("token_ids", padded_length * TOKEN_ID.itemsize, padding)
    )


def find_min_cost_cuts(
    positions: Sequence[int], penalties: Sequence[int], length: int
) -> list[int]:
    """Return the cuts that minimise padding plus penalties, from the first to the last of the ascending ``positions``.

    The total token count is fixed, so each additional sequence adds ``length`` to the padding.
    Each cut's predecessor is therefore the lowest-cost cut within ``length`` tokens, which a monotonic queue keeps
    at its front. Ties are broken in favour of the latest position.
    """
    predecessors = {}
    queue = deque([(positions[0], 0)])
    for position, penalty in zip(positions[1:], penalties[1:]):
        while queue[0][0] < position - length:
            queue.popleft()
        predecessors[position], cost = queue[0]
        cost += length + penalty
        while queue[-1][1] >= cost:
            queue.pop()
        queue.append((position, cost))
    cuts = [positions[-1]]
    while cuts[-1] in predecessors:
        cuts.append(predecessors[cuts[-1]])
    return cuts[::-1]


class _Packer:
    def __init__(self, codec: BpeCodec, config: PackingConfig):
        self.codec, self.rules = codec, config
        tokens = [
            token.decode(errors="replace") for token in codec.spellings.to_pylist()
        ]
        self.is_full_stop = np.array(
            [bool(_SENTENCE_END.search(token)) for token in tokens]
        )
        self.is_sure_stop = np.array(
            [bool(_UNAMBIGUOUS_SENTENCE_END.search(token)) for token in tokens]
        )
        self.follows_space = np.array([token.startswith(" ") for token in tokens])

    def pack_partition(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for key, range_batches in iter_sorted_groups(batches, ["id_range"]):
            next_sequence_id = key["id_range"] << 40
            for _, block in iter_sorted_groups(
                _assign_block_ids(range_batches), ["block"]
            ):
                pieces = self._pack_block(combine_batches(block), next_sequence_id)
                next_sequence_id = pieces["sequence_id"][-1].as_py() + 1
                yield pieces

    def _pack_block(
        self, docs: pa.RecordBatch, first_sequence_id: int
    ) -> pa.RecordBatch:
        ids, offsets = self.codec.encode(docs["text"])
        ends_sentence = self.is_sure_stop.take(ids)
        ends_sentence[:-1] |= self.is_full_stop.take(
            ids[:-1]
        ) & self.follows_space.take(ids[1:])
        # Keep the end id attached to the last sentence of its document.
        ends_sentence[offsets[offsets > 0] - 1] = False
        ids = np.insert(ids, offsets[1:], self.rules.end_id)
        ends_sentence = np.insert(ends_sentence, offsets[1:], True)
        doc_offsets = offsets + np.arange(len(offsets))
        sentence_offsets = np.append(0, np.flatnonzero(ends_sentence) + 1)
        cuts = np.array(
            find_min_cost_cuts(
                *self._candidates(sentence_offsets, doc_offsets), self.rules.length
            )
        )

        boundaries = np.union1d(cuts, doc_offsets)
        doc_idx, sequence_idx = (
            np.searchsorted(starts, boundaries[:-1], "right") - 1
            for starts in (doc_offsets, cuts)
        )
        columns = {
            "doc_id": docs["doc_id"].take(doc_idx),
            "start": boundaries[:-1] - doc_offsets[doc_idx],
            "length": np.diff(boundaries),
            "token_ids": binary_array(ids, boundaries).cast(pa.binary()),
            "doc_tokens": np.diff(doc_offsets)[doc_idx],
            "sequence_id": first_sequence_id + sequence_idx,
            "offset": boundaries[:-1] - cuts[sequence_idx],
        }
        return pa.record_batch(columns)

    def _candidates(
        self, sentence_offsets: np.ndarray, doc_offsets: np.ndarray
    ) -> tuple[list[int], list[int]]:
        """Return the candidate cut positions, at most one sequence length apart, and their penalties."""
        config = self.rules
        sizes = np.diff(sentence_offsets)
        step = min(config.inner_step, config.length)
        counts = np.append(
            np.where(
                sizes > min(config.long_sentence, config.length),
                (sizes - 1) // step + 1,
                1,
            ),
            1,
        )
        step_idx = ranges(np.zeros_like(counts), counts)
        positions = sentence_offsets.repeat(counts) + step * step_idx
        penalties = np.where(
            step_idx > 0, config.inner_penalty, config.sentence_penalty
        )
        penalties[np.searchsorted(positions, doc_offsets)] = 0
        return positions.tolist(), penalties.tolist()


def _assign_block_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Assign block ids within one range from each document's byte offset, regardless of batch boundaries."""
    base_offset = 0
    for batch in batches:
        byte_offsets = (
            base_offset + byte_view(batch["text"])[1] + np.arange(len(batch) + 1)
        )
        base_offset = byte_offsets[-1]
        yield batch.append_column("block", pa.array(byte_offsets[:-1] // SLICE_BYTES))
