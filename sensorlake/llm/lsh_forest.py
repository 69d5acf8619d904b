"""A MinHash LSH forest (Bawa, Condie and Ganesan, 2005), stored as a single sorted table.

Each tree is a trie over a few MinHash values per text. A text's *path* is the tree index followed
by these values, so sorting the paths flattens all tries: a node is a contiguous range of rows with
a common prefix. Two texts with Jaccard similarity s share an n-value prefix with probability s^n.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.shingles import shingle_hashes
from sensorlake.llm.text_arrays import (
    sizes_to_offsets,
    splitmix64,
    iter_symbol_chunks,
    iter_text_slices,
)
from sensorlake.session import register_pickle_by_value

register_pickle_by_value(__name__)

_SYMBOL_DTYPE = np.dtype("<u2")
_SLICE_BYTES = 2**22
_SHINGLE_CACHE_SIZE = 2**15


@dataclass(frozen=True)
class LshForest:
    """An LSH forest, configured by its dimensions and its prefix truncation limits.

    Each path starts at the full ``depth`` and is truncated until a pair at the similarity threshold
    collides in at least one tree with probability ``recall``. Truncation is cheap where a trie is
    sparse, so it continues down to ``min_depth`` while the node has at most ``sparse_node`` texts.
    """

    trees: int = 24
    depth: int = 8
    recall: float = 0.999
    min_depth: int = 4
    sparse_node: int = 16
    seed: int = 0

    def __post_init__(self) -> None:
        if not (1 <= self.trees < 2**16 and 1 <= self.min_depth <= self.depth):
            raise ValueError(
                "a forest needs 1 to 65535 trees, and 1 <= min_depth <= depth"
            )

    def recall_at(self, prefix_length: int, similarity: float) -> float:
        """Return the probability that two texts share a prefix of this length in any tree."""
        return 1 - (1 - similarity**prefix_length) ** self.trees

    def signature(self, text: Column, shingle_words: int) -> Column:
        """Compute a text's MinHash signature: its paths in all trees, concatenated."""

        @F.arrow_udf("binary")
        def compute_signatures(texts: pa.Array) -> pa.Array:
            chunks = [
                self._paths(chunk, shingle_words)
                for chunk in iter_text_slices(texts, _SLICE_BYTES)
            ]
            return pa.array(
                [paths.tobytes() for chunk in chunks for paths in chunk], pa.binary()
            )

        return compute_signatures(text)

    def _paths(self, texts: pa.Array, shingle_words: int) -> np.ndarray:
        hashes, shingle_counts = shingle_hashes(texts, shingle_words)
        # Multiplying by an odd number permutes the 32-bit values.
        num_perms = self.trees * self.depth
        multipliers = splitmix64(
            np.arange(1, num_perms + 1, dtype=np.uint64) + self.seed * num_perms
        )
        multipliers = multipliers.astype(np.uint32) | 1
        minhashes = np.full((len(texts), num_perms), 2**32 - 1, np.uint32)
        hashes_per_text = np.split(
            hashes.astype(np.uint32), np.cumsum(shingle_counts)[:-1]
        )
        for values, text_indices, sizes in iter_symbol_chunks(
            hashes_per_text, 0, _SHINGLE_CACHE_SIZE
        ):
            starts = sizes_to_offsets(sizes)[:-1]
            minima = [
                np.minimum.reduceat(values * multiplier, starts)
                for multiplier in multipliers
            ]
            np.minimum.at(minhashes, text_indices, np.transpose(minima))
        paths = np.empty((len(texts), self.trees, 1 + self.depth), _SYMBOL_DTYPE)
        paths[:, :, 0] = np.arange(self.trees)
        paths[:, :, 1:] = minhashes.reshape(len(texts), self.trees, self.depth)
        return paths

    def nodes(self, signatures: DataFrame, threshold: float) -> DataFrame:
        """Map each ``key`` with a ``signature`` to every ``node`` where it may collide with others.

        The global sort spreads a skewed node across as many tasks as needed.
        """
        if self.recall_at(1, threshold) < self.recall:
            raise ValueError(
                f"{self.trees} trees cannot reach recall {self.recall} at {threshold}"
            )
        path_bytes = (1 + self.depth) * _SYMBOL_DTYPE.itemsize
        starts = F.sequence(F.lit(1), F.lit(self.trees * path_bytes), F.lit(path_bytes))
        paths = signatures.withColumn("start", F.explode(starts)).select(
            F.substring("signature", F.col("start"), path_bytes).alias("path"), "key"
        )

        def assign_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                symbols = np.frombuffer(
                    batch["path"].cast(pa.binary(path_bytes)).buffers()[1],
                    _SYMBOL_DTYPE,
                )
                batch_paths = symbols[: len(batch) * (1 + self.depth)].reshape(
                    len(batch), -1
                )
                node_ids, may_collide = self.shorten(batch_paths, threshold)
                yield pa.record_batch({"node": node_ids, "key": batch["key"]}).filter(
                    may_collide
                )

        return paths.orderBy("path", "key").mapInArrow(
            assign_nodes, "node long, key long"
        )

    def shorten(
        self, paths: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Truncate a batch of sorted paths, returning each path's node id and whether it may collide.

        A node at a batch boundary may continue into the adjacent batch. Both batches treat it as
        dense, so all its paths are truncated to the same depth.
        """
        mismatches = np.column_stack(
            [paths[1:] != paths[:-1], np.ones(len(paths) - 1, bool)]
        )
        common_prefix_lengths = mismatches.argmax(axis=1) - 1

        def compute_node_sizes(length: int) -> np.ndarray:
            node_indices = sizes_to_offsets(common_prefix_lengths < length)
            sizes = np.bincount(node_indices).astype(float)
            sizes[[0, -1]] = np.inf
            return sizes[node_indices]

        lengths = np.full(len(paths), self.depth)
        sizes = compute_node_sizes(self.depth)
        for length in range(self.depth - 1, 0, -1):
            parent_sizes = compute_node_sizes(length)
            below_recall = self.recall_at(length + 1, threshold) < self.recall
            should_truncate = below_recall | (length >= self.min_depth) & (
                parent_sizes <= self.sparse_node
            )
            if not should_truncate.any():
                break
            lengths[should_truncate], sizes[should_truncate] = (
                length,
                parent_sizes[should_truncate],
            )

        node_ids = lengths.astype(np.uint64)
        for position, symbols in enumerate(paths.T):
            node_ids = splitmix64(node_ids) + symbols * (position <= lengths)
        return node_ids.view(np.int64), sizes > 1
