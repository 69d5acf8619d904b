"""Executor-side helpers for word shingling and exact Jaccard similarity of shingle sets."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from sensorlake.llm.text_arrays import sizes_to_offsets, splitmix64, window_start_mask
from sensorlake.session import register_pickle_by_value

register_pickle_by_value(__name__)

_WORD_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MAX_MATRIX_CELLS = 2**22


def shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of all ``width``-word shingles and the shingle count per text.

    Texts are lowercased and split on whitespace. A text shorter than ``width`` words is padded to
    one shingle, so all texts with no words share the same hash. The texts must not be null.
    """
    word_lists = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(pc.utf8_lower(texts)))
    words = pc.dictionary_encode(word_lists.flatten())
    vocab = words.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    vocab_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab)
    )
    word_counts = pc.list_value_length(word_lists).to_numpy()
    padded_sizes = np.maximum(word_counts, width)
    padding_idx = np.repeat(np.cumsum(word_counts), padded_sizes - word_counts)
    word_hashes = np.insert(vocab_hashes[words.indices.to_numpy()], padding_idx, 0)

    shingles = np.zeros(len(word_hashes) - width + 1, np.uint64)
    for shift in range(width):
        shingles *= _WORD_HASH_MULTIPLIER
        shingles += word_hashes[shift : shift + len(shingles)]
    return (
        splitmix64(shingles[window_start_mask(padded_sizes, width)]),
        padded_sizes - width + 1,
    )


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the distinct shingle hashes of each text."""
    hashes, counts = shingle_hashes(texts, width)
    return [
        np.unique(text_hashes)
        for text_hashes in np.split(hashes, np.cumsum(counts)[:-1])
    ]


def jaccard_matrix(
    texts: pa.Array, rows: slice, columns: slice, width: int
) -> np.ndarray:
    """Compute pairwise Jaccard similarity between the texts in ``rows`` and those in ``columns``.

    Intersection sizes are computed by multiplying text-shingle incidence matrices. Shingles that
    occur in only one text are omitted from them, so self-similarity values are not accurate.
    """
    hashes, counts = shingle_hashes(texts, width)
    shingle_ids = pc.dictionary_encode(hashes).indices.to_numpy().astype(np.int64)
    pair_keys = np.sort(
        shingle_ids * len(texts) + np.repeat(np.arange(len(texts)), counts)
    )
    shingle_idx, text_idx = np.divmod(
        pair_keys[np.diff(pair_keys, prepend=-1) > 0], len(texts)
    )
    set_sizes = np.bincount(text_idx, minlength=len(texts))

    doc_freqs = np.bincount(shingle_idx)
    text_idx = text_idx[doc_freqs[shingle_idx] > 1]
    doc_freqs = doc_freqs[doc_freqs > 1]
    offsets = sizes_to_offsets(doc_freqs)
    overlap = np.zeros((len(set_sizes[rows]), len(set_sizes[columns])))
    block_size = max(1, _MAX_MATRIX_CELLS // len(texts))
    for start in range(0, len(doc_freqs), block_size):
        block = doc_freqs[start : start + block_size]
        incidence = np.zeros((len(texts), len(block)), np.float32)
        incidence[
            text_idx[offsets[start] : offsets[start + len(block)]],
            np.arange(len(block)).repeat(block),
        ] = 1
        overlap += incidence[rows] @ incidence[columns].T
    overlap /= set_sizes[rows, None] + set_sizes[columns] - overlap
    return overlap
