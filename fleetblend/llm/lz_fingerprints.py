"""Document fingerprints that approximate how well two texts would compress together.

Text bytes are parsed with LZ78: each phrase is the shortest prefix of the remaining input not yet in the dictionary.
The smallest hashes of the phrase set form the fingerprint, and two fingerprints estimate the Jaccard
similarity of their sets (Raff and Nicholas, 2017). No tokenisation is needed, so it works for any writing system.
"""

from __future__ import annotations

from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    array_union,
    sort_array,
    when,
)

from fleetblend.llm.batches import apply_kernel, ranges, segment_sums, sanitize_text
from fleetblend.models.bootstrap import mix64

SIGNATURE_SIZE = 128

# Nested dictionaries parse faster than a flat table but use ten times the memory. Both produce the same phrases.
_FLAT_FROM_BYTES = 1 << 20
_PHRASES_PER_BATCH = 1 << 9


def fingerprint(text: Column | str, size: int = SIGNATURE_SIZE) -> Column:
    """Return the ``size`` smallest phrase hashes of the full text, of any length, as an ascending ``array<long>``.

    The result depends only on the text, so identical texts have identical fingerprints. Texts with fewer phrases
    produce a shorter array, and null or empty texts produce an empty array.
    """

    def compute_signatures(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_smallest_hashes(text_bytes, size) for text_bytes in texts.to_pylist()],
            pa.list_(pa.int64()),
        )

    return apply_kernel(
        compute_signatures, sanitize_text(text).cast("binary"), "array<long>"
    )


def jaccard_similarity(
    first: Column | str, second: Column | str, size: int = SIGNATURE_SIZE
) -> Column:
    """Estimate Jaccard similarity (0 to 1) as the fraction of the union's smallest hashes present in both sets.

    The estimate is exact if the union has at most ``size`` phrases. Returns 1 if both fingerprints are empty,
    and null if either is null.
    """
    union_sketch = F.slice(sort_array(array_union(first, second)), 1, size)
    shared_hashes = array_intersect(union_sketch, array_intersect(first, second))
    both_empty = array_size(first) + array_size(second) == 0
    return when(both_empty, 1.0).otherwise(
        array_size(shared_hashes) / array_size(union_sketch)
    )


def phrase_offsets(text: bytes) -> np.ndarray:
    """Return the offsets of the LZ78 phrase boundaries. Any trailing bytes match a phrase already in the dictionary."""
    if len(text) >= _FLAT_FROM_BYTES:
        return _phrase_offsets_by_table(text)
    trie = node = {}
    byte_iter = iter(text)
    remaining_counts = [len(text)]
    count_remaining = byte_iter.__length_hint__
    for byte in byte_iter:
        if byte in node:
            node = node[byte]
        else:
            node[byte], node = {}, trie
            remaining_counts.append(count_remaining())
    return len(text) - np.array(remaining_counts)


def _phrase_offsets_by_table(text: bytes) -> np.ndarray:
    """Parse using an open-addressing hash table as the trie. Each node is a slot that stores its parent and byte."""
    # At most 2^16 + 2^8 phrases are shorter than three bytes, so a sixth of the slots always stays free.
    root = n_slots = (len(text) * 2 // 5 + (1 << 17)) | 1
    table = array("q", [-1]) * n_slots
    offsets = array("q", [0])
    node = root
    for end, byte in enumerate(text, 1):
        key = node << 8 | byte
        node = key * 2_654_435_761 % n_slots
        while (stored_key := table[node]) != key:
            if stored_key < 0:
                table[node], node = key, root
                offsets.append(end)
                break
            node = (node + 1) % n_slots
    return np.frombuffer(offsets, np.int64)


def _phrase_hashes(text: bytes, offsets: np.ndarray) -> np.ndarray:
    """Hash each phrase by summing the hashes of its (position, byte) pairs and keeping the upper 32 bits."""
    positions = ranges(0 * offsets[1:], np.diff(offsets))
    byte_hashes = mix64(
        positions << 8 | np.frombuffer(text, np.uint8, len(positions), offsets[0])
    )
    return (segment_sums(byte_hashes, offsets - offsets[0]) >> 32).astype(np.int64)


def _smallest_hashes(text: bytes, size: int) -> np.ndarray:
    offsets = phrase_offsets(text)
    step = len(offsets) if len(text) < _FLAT_FROM_BYTES else _PHRASES_PER_BATCH
    hashes = np.concatenate(
        [
            _phrase_hashes(text, offsets[i : i + step + 1])
            for i in range(0, len(offsets), step)
        ]
    )
    hashes.sort()
    is_new = np.ones(len(hashes), bool)
    is_new[1:] = hashes[1:] != hashes[:-1]
    return hashes[is_new][:size]
