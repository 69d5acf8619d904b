"""A toxicity classifier on character n-grams with naive Bayes scaling (Wang and Manning, 2012).

Each text is represented as a bag of hashed n-grams. Each n-gram is scaled by its log-count ratio
between toxic and clean texts, and a logistic regression is fitted to the scaled features. As a
result, n-grams that naive Bayes finds discriminative are regularized less.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sensorlake.llm.text_arrays import (
    to_code_points,
    each_text,
    sizes_to_offsets,
    limit_arrow_batch_size,
)
from sensorlake.session import checkpoint, register_pickle_by_value
from sensorlake.skew.joins import lookup_join

register_pickle_by_value(__name__)

# The 99.9% quantile of the chi-squared distribution with one degree of freedom.
G_TEST_CRITICAL_VALUE = 10.83

_BUCKET_BITS = 22
# Sentinel bucket added to every text, so the same pass counts both n-grams and texts.
_TOTAL_COUNT_BUCKET = 2**_BUCKET_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_WINDOW = 2**18
_SHORT_TEXT_CHARS = 1000
_PASSAGE_CHARS = 4000
_VALUES_PER_TASK = 2_000_000


@dataclass(frozen=True)
class CharNgrams:
    """Extracts character n-grams from lowercased words padded with a space on each side."""

    shortest: int = 3
    longest: int = 8

    def count(
        self, text: str, bucket_mask: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted n-gram hash buckets and their counts, filtered by ``bucket_mask`` if set."""
        symbols = np.maximum(to_code_points(f" {text.lower()} "), ord(" "))
        partial_counts = []
        for start in range(0, len(symbols), _WINDOW):
            hashed = self._buckets(symbols[start : start + _WINDOW + self.longest - 1])
            hashed = hashed if bucket_mask is None else hashed[bucket_mask.take(hashed)]
            partial_counts.append(np.unique(hashed, return_counts=True))
            if len(partial_counts) > 1:
                buckets, counts = map(np.concatenate, zip(*partial_counts))
                buckets, inverse = np.unique(buckets, return_inverse=True)
                partial_counts = [(buckets, np.bincount(inverse, counts))]
        return partial_counts[0]

    def _buckets(self, symbols: np.ndarray) -> np.ndarray:
        """Return the bucket of every n-gram that starts within the first ``_WINDOW`` symbols."""
        hashes = np.zeros(len(symbols) + 1, np.uint32)
        ngram_hashes = []
        in_word = np.arange(len(hashes)) < _WINDOW
        is_non_space = symbols != ord(" ")
        for length in range(1, self.longest + 1):
            hashes = (hashes[:-1] + symbols[length - 1 :]) * _HASH_MULTIPLIER
            in_word = (
                in_word[:-1] & is_non_space[length - 2 : -1]
                if length > 2
                else in_word[:-1]
            )
            if length >= self.shortest:
                ngram_hashes.append(hashes[in_word])
        return np.concatenate(ngram_hashes) >> (32 - _BUCKET_BITS)


@dataclass(frozen=True)
class ToxicityModel:
    """Linear model over sorted n-gram buckets. The weights include the naive Bayes scaling."""

    ngrams: CharNgrams
    buckets: np.ndarray
    weights: np.ndarray
    intercept: float

    def terms(self, texts: Iterable[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the feature indices and weighted term frequencies of each text.

        Counts are log-scaled and length-normalized, since long texts have more chance matches.
        """
        bucket_mask = np.zeros(2**_BUCKET_BITS, bool)
        bucket_mask[self.buckets] = True
        for text in texts:
            buckets, counts = self.ngrams.count(text, bucket_mask)
            indices = self.buckets.searchsorted(buckets)
            frequencies = np.log1p(counts / (1 + len(text) / _SHORT_TEXT_CHARS) ** 0.5)
            yield indices, self.weights[indices] * frequencies

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return each text's toxicity probability: the maximum over the text and its passages."""
        text_indices: list[int] = []

        def iter_passages() -> Iterator[str]:
            for text_idx, text in enumerate(each_text(texts)):
                for passage in _iter_text_and_passages(text):
                    text_indices.append(text_idx)
                    yield passage

        margins = [values.sum() for _, values in self.terms(iter_passages())]
        max_margins = np.full(len(texts), -np.inf)
        np.maximum.at(max_margins, text_indices, margins)
        return pa.array(np.exp(-np.logaddexp(0, -max_margins - self.intercept)))


def _iter_text_and_passages(text: str) -> Iterator[str]:
    """Yield the text and, if it is long, equal-sized passages so toxic content is not diluted."""
    yield text
    num_passages = len(text) // _PASSAGE_CHARS
    for i in range(num_passages if num_passages > 1 else 0):
        yield text[i * len(text) // num_passages : (i + 1) * len(text) // num_passages]


def join_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Join documents to their ``toxic`` labels on ``doc_id`` and return ``text`` and ``label``.

    Null IDs and null labels are ignored. A document with several labels is toxic if any of them is.
    """
    doc_labels = (
        labels.where(F.col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg(F.max((F.col("toxic").cast("int") > 0).cast("int")).alias("label"))
    )
    return lookup_join(docs.select("doc_id", "text"), doc_labels, ["doc_id"]).select(
        "text", "label"
    )


def _count_document_frequencies(examples: DataFrame, ngrams: CharNgrams) -> DataFrame:
    """Count the ``clean`` and ``toxic`` texts that contain each ``bucket``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, _TOTAL_COUNT_BUCKET + 1), np.int32)
        for batch in batches:
            for text, label in zip(
                each_text(batch["text"]), batch["label"].to_pylist()
            ):
                counts[label][
                    np.append(ngrams.count(text)[0], _TOTAL_COUNT_BUCKET)
                ] += 1
        seen_buckets = np.flatnonzero(counts.any(axis=0))
        yield pa.record_batch(
            [seen_buckets, *counts[:, seen_buckets]], ["bucket", "clean", "toxic"]
        )

    partial_counts = examples.mapInArrow(
        count_partition, "bucket long, clean int, toxic int"
    )
    return checkpoint(
        partial_counts.groupBy("bucket")
        .sum("clean", "toxic")
        .toDF(*partial_counts.columns)
    )


def _g_statistic(num_clean: int, num_toxic: int) -> Column:
    """Return the G-test statistic for independence between bucket presence and label."""
    pooled_rate = (F.col("clean") + F.col("toxic")) / (num_clean + num_toxic)
    cells = [
        cell
        for doc_freq, total in (
            (F.col("clean"), num_clean),
            (F.col("toxic"), num_toxic),
        )
        for cell in (
            (doc_freq, total * pooled_rate),
            (total - doc_freq, total * (1 - pooled_rate)),
        )
    ]
    return 2 * sum(
        F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0)
        for observed, expected in cells
    )


def _build_feature_vectors(
    examples: DataFrame, scaling_model: ToxicityModel
) -> DataFrame:
    """Convert examples to sparse vectors of n-gram frequencies weighted by ``scaling_model``."""

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = list(scaling_model.terms(each_text(batch["text"])))
            indices, values = map(np.concatenate, zip(*features))
            offsets = sizes_to_offsets(
                [len(row_indices) for row_indices, _ in features]
            )
            vector_fields = {
                "type": pa.array(np.zeros(len(batch), np.int8)),
                "size": pa.array(
                    np.full(len(batch), len(scaling_model.buckets), np.int32)
                ),
                "indices": pa.ListArray.from_arrays(offsets, indices.astype(np.int32)),
                "values": pa.ListArray.from_arrays(offsets, values),
            }
            vectors = pa.StructArray.from_arrays(
                list(vector_fields.values()), list(vector_fields)
            )
            yield pa.record_batch({"label": batch["label"], "features": vectors})

    schema = StructType().add("label", "integer").add("features", VectorUDT())
    return examples.mapInArrow(vectorize, schema)


def train_toxicity_model(
    examples: DataFrame,
    ngrams: CharNgrams = CharNgrams(),
    max_features: int = 100_000,
    min_g_statistic: float = G_TEST_CRITICAL_VALUE,
    min_log_ratio: float = 1.0,
    l2_penalty: float = 1.0,
) -> ToxicityModel:
    """Train the classifier on all rows of ``text`` and ``label`` (0 or 1; nulls are ignored).

    Selects the top ``max_features`` n-grams by G statistic, among those that reach
    ``min_g_statistic`` and have an absolute log-count ratio of at least ``min_log_ratio``. If none
    qualify, e.g. when a class is missing, the model always predicts the smoothed toxic class prior.
    """
    limit_arrow_batch_size(examples.sparkSession)
    examples = examples.select("text", F.col("label").cast("int")).where(
        "label IN (0, 1)"
    )
    doc_freqs = _count_document_frequencies(examples, ngrams)
    _, num_clean, num_toxic = doc_freqs.where(
        F.col("bucket") == _TOTAL_COUNT_BUCKET
    ).first() or (None, 0, 0)
    prior_model = ToxicityModel(
        ngrams,
        np.zeros(0, np.uint32),
        np.zeros(0),
        np.log((num_toxic + 1) / (num_clean + 1)),
    )
    if not (num_clean and num_toxic):
        return prior_model

    # Apply the same smoothing to both rates so that rare n-grams favor neither class.
    smoothing = 1 / (num_clean + num_toxic)
    log_ratio = F.log(
        (F.col("toxic") / num_toxic + smoothing)
        / (F.col("clean") / num_clean + smoothing)
    )
    selected = (
        doc_freqs.withColumns(
            {"ratio": log_ratio, "evidence": _g_statistic(num_clean, num_toxic)}
        )
        .where(
            (F.col("evidence") >= min_g_statistic) & (F.abs("ratio") >= min_log_ratio)
        )
        .where(F.col("bucket") != _TOTAL_COUNT_BUCKET)
        .orderBy(F.desc("evidence"), "bucket")
        .limit(max_features)
        .toArrow()
        .sort_by("bucket")
        .to_pandas()
    )
    if selected.empty:
        return prior_model
    buckets = selected["bucket"].to_numpy(np.uint32)
    log_ratios = selected["ratio"].to_numpy()

    # Repartition: vectors are far smaller than texts, and each iteration runs a task per partition.
    num_partitions = (
        1
        + int(selected["clean"].sum() + selected["toxic"].sum() + num_clean)
        // _VALUES_PER_TASK
    )
    vectors = _build_feature_vectors(
        examples, ToxicityModel(ngrams, buckets, log_ratios, 0.0)
    )
    # Partially correct class imbalance by weighting with the square root of the class ratio.
    weighted = vectors.withColumn(
        "weight", F.pow((num_clean / num_toxic) ** 0.5, "label")
    )
    estimator = LogisticRegression(
        regParam=l2_penalty / (num_clean + num_toxic),
        standardization=False,
        weightCol="weight",
        maxIter=40,
    )
    lr_model = estimator.fit(checkpoint(weighted.repartition(num_partitions)))
    return ToxicityModel(
        ngrams,
        buckets,
        log_ratios * lr_model.coefficients.toArray(),
        lr_model.intercept,
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` column with the probability that ``text`` is toxic, based on the full text.

    The score depends only on the text, so identical texts get identical scores. Null and empty
    texts have no n-grams and are scored by the intercept alone.
    """
    limit_arrow_batch_size(docs.sparkSession)
    return docs.withColumn(
        "score", F.arrow_udf(lambda texts: model.scores(texts), "double")("text")
    )
