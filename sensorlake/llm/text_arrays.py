"""Executor-side helpers for converting Arrow text batches to NumPy arrays of bounded size."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from sensorlake.session import register_pickle_by_value

register_pickle_by_value(__name__)

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 3 * 2**20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to a few megabytes, unless a limit is already configured.

    Spark's default suits narrow rows. A batch of full texts is copied several times, both off-heap
    and in the Python worker, and neither side releases that memory.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


class SymbolChunk(NamedTuple):
    """Concatenated text segments, with each segment's source text index (``owners``) and size."""

    symbols: np.ndarray
    owners: np.ndarray
    sizes: np.ndarray


def iter_text_slices(texts: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``max_bytes``. Nulls become empty; no text is split."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    boundaries = np.flatnonzero(np.diff(np.cumsum(sizes) // max_bytes)) + 1
    for start, end in zip([0, *boundaries], [*boundaries, len(texts)]):
        yield texts[start:end].fill_null("")
    pa.default_memory_pool().release_unused()


def each_text(texts: pa.Array) -> Iterator[str]:
    """Yield each text as a Python string, replacing nulls with empty strings."""
    return (text.as_py() or "" for text in texts)


def to_code_points(text: str) -> np.ndarray:
    """Convert a text to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def iter_symbol_chunks(
    texts: Iterable[np.ndarray], overlap: int, chunk_size: int
) -> Iterator[SymbolChunk]:
    """Regroup symbol arrays into chunks of about ``chunk_size``; ``owners`` indexes into ``texts``.

    Long texts are split into segments that overlap by ``overlap`` symbols, so each window of
    ``overlap + 1`` symbols falls in exactly one segment. Texts shorter than a window are skipped.
    """
    segments, text_indices, buffered_size = [], [], 0
    for text_idx, symbols in enumerate(texts):
        for start in range(0, len(symbols) - overlap, chunk_size):
            segments.append(symbols[start : start + chunk_size + overlap])
            text_indices.append(text_idx)
            buffered_size += len(segments[-1])
            if buffered_size >= chunk_size:
                yield _build_chunk(segments, text_indices)
                segments, text_indices, buffered_size = [], [], 0
    if segments:
        yield _build_chunk(segments, text_indices)


def _build_chunk(segments: list[np.ndarray], text_indices: list[int]) -> SymbolChunk:
    return SymbolChunk(
        np.concatenate(segments),
        np.array(text_indices),
        np.array([len(s) for s in segments]),
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def window_start_mask(sizes: np.ndarray, width: int) -> np.ndarray:
    """Return a mask of the start positions whose ``width``-symbol window fits in one segment.

    Every segment must have at least ``width`` symbols.
    """
    ends = np.cumsum(sizes)
    mask = np.ones(ends[-1], bool)
    mask[ends[:, None] - np.arange(1, width)] = False
    return mask[: len(mask) - width + 1]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit values with the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
