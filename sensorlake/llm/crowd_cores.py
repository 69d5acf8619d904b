"""Link the core of a large near-duplicate cluster without pairwise comparisons.

Jaccard distance is a metric. By the triangle inequality, texts within half the distance threshold
of a *centroid* are within the threshold of each other, so one comparison per text establishes all
their links. The centroid is the set of shingles present in most texts, which reconstructs their
common original even if it is not in the corpus. The choice of centroid affects the size of the
core, but never the correctness of a link.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.shingles import shingle_sets
from sensorlake.llm.text_arrays import iter_text_slices
from sensorlake.session import checkpoint, register_pickle_by_value
from sensorlake.skew.joins import lookup_join

register_pickle_by_value(__name__)

_SLICE_BYTES = 2**22
# Exclude texts this close to the core's boundary, so that rounding error can't decide a link.
_EPSILON = 1e-9


def _compute_centroid(sample: pa.Table, shingle_words: int) -> pa.Table:
    doc_shingles = shingle_sets(
        sample["text"].combine_chunks().fill_null(""), shingle_words
    )
    shingles, doc_freqs = np.unique(np.concatenate(doc_shingles), return_counts=True)
    centroid = shingles[2 * doc_freqs > len(doc_shingles)]
    return sample.select(["crowd"])[:1].append_column("centre", [[centroid.tobytes()]])


def _jaccard_similarity(shingles: np.ndarray, centroid: bytes) -> float:
    centroid_shingles = np.frombuffer(centroid, np.uint64)
    overlap = len(np.intersect1d(shingles, centroid_shingles, assume_unique=True))
    return overlap / (len(shingles) + len(centroid_shingles) - overlap)


def find_core_links(
    texts: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    """Return each core member's ``key``, in-core ``links`` count and ``anchor`` (lowest core key).

    ``texts`` has one row per distinct ``text``, with its ``key``, cluster id (``crowd``) and number
    of ``copies``. Rows flagged ``on_panel`` are the sample used to compute their cluster's centroid
    and must fit into one task.
    """

    @F.arrow_udf("double")
    def similarity(texts: pa.Array, centroids: pa.Array) -> pa.Array:
        batches = (
            shingle_sets(batch, shingle_words)
            for batch in iter_text_slices(texts, _SLICE_BYTES)
        )
        pairs = zip((shingles for batch in batches for shingles in batch), centroids)
        return pa.array(
            [
                _jaccard_similarity(shingles, centroid.as_py())
                for shingles, centroid in pairs
            ],
            pa.float64(),
        )

    centroids = (
        texts.where("on_panel")
        .groupBy("crowd")
        .applyInArrow(
            lambda sample: _compute_centroid(sample, shingle_words),
            "crowd long, centre binary",
        )
    )
    # Marked non-deterministic so that the filter is not pushed into the join condition.
    is_in_core = (
        similarity.asNondeterministic()("text", "centre")
        > (1 + threshold) / 2 + _EPSILON
    )
    core_texts = lookup_join(texts, centroids, ["crowd"]).where(is_in_core)
    members = checkpoint(core_texts.select("key", "crowd", "copies"))
    cores = members.groupBy("crowd").agg(
        F.sum("copies").alias("documents"), F.min("key").alias("anchor")
    )
    link_count = F.col("documents") - F.col("copies")
    return lookup_join(members, cores, ["crowd"]).select(
        "key", link_count.alias("links"), "anchor"
    )
