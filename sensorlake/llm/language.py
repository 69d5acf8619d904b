"""Language identification using prediction by partial matching (PPM; Cleary and Witten, 1984).

Each language has a tree of byte contexts with next-byte counts. A byte is encoded in the longest
context in which it was observed, after an escape from each longer context. The model is not
updated during encoding, and the language with the shortest code length is predicted.

A context and its next byte form an *n-gram*, packed into one integer with the last byte in the
least significant position.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.columns import pack_payload, unpack_payload, expand_struct
from sensorlake.llm.text_arrays import (
    each_text,
    sizes_to_offsets,
    limit_arrow_batch_size,
    iter_symbol_chunks,
    window_start_mask,
)
from sensorlake.session import checkpoint, register_pickle_by_value
from sensorlake.skew.ordering import top_n_per_key_salted

register_pickle_by_value(__name__)

UNDETERMINED = "und"
MAX_ORDER = 6

_ALPHABET_SIZE = 256
_SLAB_BYTES = 2**21
_MAX_BUFFERED_NGRAMS = 2**19
_PREDICTION_SCHEMA = "lang_pred string, score double, bits_per_byte double"


def _search_sorted(
    keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of ``values`` in the sorted ``keys`` and a mask of which were found."""
    indices = np.minimum(np.searchsorted(keys, values), len(keys) - 1)
    return indices, keys[indices] == values


def _last_bytes(ngrams: np.ndarray, count: int) -> np.ndarray:
    return ngrams & (_ALPHABET_SIZE**count - 1)


class _ContextLevel:
    """Statistics for all contexts of one order (length) in a context tree."""

    def __init__(
        self,
        order: int,
        ngrams: np.ndarray,
        counts: np.ndarray,
        lower_level: _ContextLevel | None,
    ):
        self.order = order
        self.grams = ngrams
        self.counts = counts
        self.contexts, starts, self.variety = np.unique(
            ngrams >> 8, return_index=True, return_counts=True
        )
        # Escape method C: the escape count is the number of distinct next bytes in the context.
        self.weight = np.add.reduceat(counts, starts) + self.variety
        # After an escape, these bytes and their counts are excluded from the next lower order.
        self.excluded = self.variety
        if lower_level is not None:
            suffix_indices, _ = _search_sorted(
                lower_level.grams, _last_bytes(ngrams, order)
            )
            self.excluded = np.add.reduceat(lower_level.counts[suffix_indices], starts)


class ContextTree:
    """Static PPM model for one language, built from n-grams sorted by context length and value."""

    def __init__(self, orders: np.ndarray, ngrams: np.ndarray, counts: np.ndarray):
        self._levels: list[_ContextLevel] = []
        for order in range(orders.max() + 1):
            mask = orders == order
            lower_level = self._levels[-1] if order else None
            self._levels.append(
                _ContextLevel(order, ngrams[mask], counts[mask], lower_level)
            )

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given its context."""
        probability = np.ones(len(ngrams))
        excluded = np.zeros(len(ngrams))
        pending = np.ones(len(ngrams), bool)
        for level in reversed(self._levels):
            rows = np.flatnonzero(pending)
            suffixes = _last_bytes(ngrams[rows], level.order + 1)
            context_idx, context_found = _search_sorted(level.contexts, suffixes >> 8)
            rows = rows[context_found]
            context_idx = context_idx[context_found]
            ngram_idx, ngram_found = _search_sorted(
                level.grams, suffixes[context_found]
            )
            frequency = np.where(
                ngram_found, level.counts[ngram_idx], level.variety[context_idx]
            )
            probability[rows] *= frequency / (
                level.weight[context_idx] - excluded[rows]
            )
            excluded[rows] = level.excluded[context_idx]
            pending[rows] = ~ngram_found
        probability[pending] /= _ALPHABET_SIZE - excluded[pending]
        return -np.log2(probability)


def _iter_ngrams(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield chunks of (n-grams, text indices, n-gram count per text).

    There is one n-gram per byte of lowercased text. Texts are left-padded with newlines to provide
    the initial context.
    """
    padded = (
        np.frombuffer(b"\n" * order + text.lower().encode(), np.uint8)
        for text in each_text(texts)
    )
    for symbols, text_indices, sizes in iter_symbol_chunks(padded, order, _SLAB_BYTES):
        ngrams = np.zeros(len(symbols) - order, np.int64)
        for offset in range(order + 1):
            ngrams <<= 8
            ngrams |= symbols[offset : offset + len(ngrams)]
        yield ngrams[window_start_mask(sizes, order + 1)], text_indices, sizes - order


@dataclass(frozen=True)
class LanguageModel:
    """One context tree per language, with contexts of up to ``order`` bytes."""

    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's code length in bits per language, and its number of encoded bytes."""
        bits = np.zeros((len(texts), len(self.trees)))
        byte_counts = np.zeros(len(texts))
        for ngrams, text_indices, sizes in _iter_ngrams(texts, self.order):
            encoded = pc.dictionary_encode(ngrams)
            distinct_ngrams = encoded.dictionary.to_numpy()
            indices = encoded.indices.to_numpy()
            starts = sizes_to_offsets(sizes)[:-1]
            for lang_idx, tree in enumerate(self.trees.values()):
                ngram_bits = tree.code_lengths(distinct_ngrams).take(indices)
                np.add.at(
                    bits[:, lang_idx], text_indices, np.add.reduceat(ngram_bits, starts)
                )
            np.add.at(byte_counts, text_indices, sizes)
        return bits, byte_counts

    def judge(self, texts: pa.Array) -> pa.Array:
        """Return each text's predicted language, its posterior probability and bits per byte."""
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        bits_per_byte = np.zeros(len(texts))
        is_scored = np.zeros(len(texts), bool)
        if self.trees:
            is_scored[:] = [any(map(str.isalpha, text)) for text in each_text(texts)]
            bits, byte_counts = (
                values[is_scored] for values in self.code_lengths(texts)
            )
            min_bits = bits.min(axis=1)
            languages[is_scored] = np.array(list(self.trees), object)[
                bits.argmin(axis=1)
            ]
            scores[is_scored] = 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1)
            bits_per_byte[is_scored] = min_bits / byte_counts
        return pa.StructArray.from_arrays(
            [
                pa.array(languages, pa.string()),
                pa.array(scores),
                pa.array(bits_per_byte, mask=~is_scored),
            ],
            ["lang_pred", "score", "bits_per_byte"],
        )


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    """Count the highest-order n-grams per language, pre-aggregating in a bounded buffer."""

    def merge_counts(tables: list[pa.Table]) -> pa.Table:
        grouped = pa.concat_tables(tables).group_by(["lang", "gram"], use_threads=False)
        return grouped.aggregate([("count", "sum")]).rename_columns(
            {"count_sum": "count"}
        )

    buffer: list[pa.Table] = []
    for batch in batches:
        for lang in pc.unique(batch["lang"]):
            for ngrams, _, _ in _iter_ngrams(
                batch["text"].filter(pc.equal(batch["lang"], lang)), order
            ):
                values, counts = pc.value_counts(ngrams).flatten()
                langs = pa.repeat(lang, len(values))
                buffer.append(
                    pa.table({"lang": langs, "gram": values, "count": counts})
                )
                if sum(map(len, buffer)) > _MAX_BUFFERED_NGRAMS:
                    yield from merge_counts(buffer).to_batches()
                    buffer = []
    if buffer:
        yield from merge_counts(buffer).to_batches()


def _select_top_ngrams(counts: DataFrame, max_grams: int) -> DataFrame:
    """Keep each language's ``max_grams`` most frequent n-grams, preferring shorter ones on ties.

    An n-gram is never more frequent than its suffix, so the pruned result is still a tree.
    Unigrams (at most 256) are always kept.
    """
    banded = counts.withColumn("band", F.floor(F.log2("count")))
    band_sizes = banded.groupBy("lang", "band").agg(F.count("*").alias("grams"))
    num_preceding = F.expr(
        "sum(grams) OVER (PARTITION BY lang ORDER BY band DESC) - grams"
    )
    # At most 63 power-of-two bands per language. Only the one that crosses the limit is sorted.
    banded = banded.join(
        F.broadcast(band_sizes.withColumn("room", max_grams - num_preceding)),
        ["lang", "band"],
    )
    band_fits = F.col("grams") <= F.col("room")
    has_context = F.col("order") > 0
    cutoff_band = banded.where(~band_fits & (F.col("room") > 0))
    order_by = [F.desc("count"), "order", "gram"]
    ranked = top_n_per_key_salted(cutoff_band, ["lang"], order_by, max_grams, "place")
    top_in_cutoff_band = ranked.where(
        has_context & (F.col("place") <= F.col("room"))
    ).drop("place")
    return banded.where(band_fits | ~has_context).unionByName(top_in_cutoff_band)


def train_language_model(
    docs: DataFrame, order: int = 3, max_grams: int = 100_000, max_languages: int = 256
) -> LanguageModel:
    """Train a PPM model for each ``lang`` from the n-gram counts of every full ``text``.

    Rows with a null ``lang`` or a null or empty text are ignored, and duplicate rows count once per
    occurrence. The model size is bounded: each language keeps its ``max_grams`` most frequent
    n-grams, and more than ``max_languages`` languages raise a ``ValueError``.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must lie between 0 and {MAX_ORDER}, got {order}")
    limit_arrow_batch_size(docs.sparkSession)
    highest_order_counts = (
        docs.where(F.col("lang").isNotNull())
        .select("lang", "text")
        .mapInArrow(
            lambda batches: _count_ngrams(batches, order),
            "lang string, gram long, count long",
        )
    )
    masks = F.array(
        *(F.lit(_ALPHABET_SIZE ** (n + 1) - 1).cast("long") for n in range(order + 1))
    )
    counts = checkpoint(
        highest_order_counts.select("*", F.posexplode(masks).alias("order", "mask"))
        .groupBy("lang", "order", F.col("gram").bitwiseAND(F.col("mask")).alias("gram"))
        .agg(F.sum("count").alias("count"))
    )
    if counts.select("lang").distinct().count() > max_languages:
        raise ValueError(f"lang has more than {max_languages} different values")
    table = (
        _select_top_ngrams(counts, max_grams)
        .select("lang", "order", "gram", "count")
        .toArrow()
    )
    by_language = table.to_pandas().sort_values(["order", "gram"]).groupby("lang")
    trees = {
        lang: ContextTree(
            *(rows[name].to_numpy() for name in ("order", "gram", "count"))
        )
        for lang, rows in by_language
    }
    return LanguageModel(order, trees)


def _predict_language(docs: DataFrame, model: LanguageModel) -> Column:
    limit_arrow_batch_size(docs.sparkSession)
    # Mark the UDF non-deterministic so that filtering on the prediction does not re-evaluate it.
    return F.arrow_udf(
        lambda texts: model.judge(texts), _PREDICTION_SCHEMA
    ).asNondeterministic()("text")


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its posterior ``score`` and the ``bits_per_byte`` of the full ``text``.

    Texts that are null or contain no letters get ``und``, a score of 0 and a null
    ``bits_per_byte``, as do all texts if the model has no languages. Ties go to the language that
    sorts first.
    """
    return expand_struct(docs, _predict_language(docs, model))


def filter_known_languages(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.9,
    max_bits_per_byte: float = 12.0,
) -> DataFrame:
    """Keep documents confidently identified as one of the model's languages, schema unchanged.

    Drops ``und`` texts, ambiguous texts scoring below ``min_score``, and texts that exceed
    ``max_bits_per_byte`` under every language. The default limit is a 50% size expansion, which an
    unknown script exceeds but unusual vocabulary does not.
    """
    prediction = F.col("verdict")
    is_accepted = (prediction["score"] >= min_score) & (
        prediction["bits_per_byte"] <= max_bits_per_byte
    )
    return unpack_payload(
        pack_payload(docs, verdict=_predict_language(docs, model)).where(is_accepted)
    )
