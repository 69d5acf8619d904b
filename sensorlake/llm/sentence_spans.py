"""Passage-level deduplication with a sliding window of sentences (based on Raffel et al., 2020).

Each span of consecutive sentences is hashed. The first occurrence of a span in the corpus is kept
and all later occurrences are removed. Only hashes and offsets are shuffled.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.llm.columns import (
    PAYLOAD_COLUMN,
    pack_payload,
    document_sort_key,
    unpack_payload,
)
from sensorlake.llm.text_arrays import (
    each_text,
    sizes_to_offsets,
    limit_arrow_batch_size,
    splitmix64,
    iter_text_slices,
)
from sensorlake.session import checkpoint, register_pickle_by_value
from sensorlake.skew.groups import SkewAwareGroups
from sensorlake.skew.joins import lookup_join

register_pickle_by_value(__name__)

# A sentence ends at a newline, at CJK terminal punctuation, or at terminal punctuation followed by
# whitespace. Closing quotes and trailing whitespace are included in the sentence.
_SENTENCE_END_PATTERN = re.compile(
    r"""[.!?…\n。！？](?:(?<=\n)|(?<=[。！？])[」』）”]*|["'”’»)\]]*\s)\s*"""
)
_WORD_PATTERN = re.compile(r"(\S+)\s*")
# Sentences with more words than this are split into clauses averaging _CLAUSE_WORDS words.
_MAX_SENTENCE_WORDS = 50
_CLAUSE_WORDS = 6
_SLICE_BYTES = 2**21
_SPANS_SCHEMA = "array<struct<hash: long, start: int, end: int>>"


@dataclass(frozen=True)
class SpanRule:
    """Minimum length thresholds that make a span unlikely to repeat by chance.

    A span needs at least ``sentences`` sentences and ``min_words`` words, or ``long_words`` words
    regardless of sentence count. In sentences without spaces, eight characters count as one word.
    """

    sentences: int = 3
    min_words: int = 20
    long_words: int = 30

    def __post_init__(self) -> None:
        if not (self.sentences >= 1 and 1 <= self.min_words <= self.long_words):
            raise ValueError(
                "a span needs a sentence, and 1 <= min_words <= long_words"
            )

    def reach(self, word_counts: np.ndarray) -> np.ndarray:
        """Return the sentence count of the shortest qualifying span starting at each sentence."""
        offsets = sizes_to_offsets(word_counts)
        starts = np.arange(len(word_counts))
        min_span_lengths = (
            np.searchsorted(offsets, offsets[:-1] + self.min_words) - starts
        )
        long_span_lengths = (
            np.searchsorted(offsets, offsets[:-1] + self.long_words) - starts
        )
        return np.minimum(
            np.maximum(min_span_lengths, self.sentences), long_span_lengths
        )


def sentences(text: str) -> list[tuple[int, int, int, int]]:
    """Return ``(start, end, word count, hash)`` per sentence; hashing normalizes whitespace."""
    records = []
    start = 0
    for end in [
        *(match.end() for match in _SENTENCE_END_PATTERN.finditer(text)),
        len(text),
    ]:
        words = text[start:end].split()
        if len(words) > _MAX_SENTENCE_WORDS:
            records += _split_into_clauses(text, start, end)
        elif words:
            records.append(_hash_sentence(start, end, words))
        start = end
    return records


def _hash_sentence(start: int, end: int, words: list[str]) -> tuple[int, int, int, int]:
    word_count = len(words) if len(words) > 1 else 1 + len(words[0]) // 8
    return start, end, word_count, xxhash.xxh3_64_intdigest(" ".join(words))


def _split_into_clauses(
    text: str, start: int, end: int
) -> Iterator[tuple[int, int, int, int]]:
    """Split unpunctuated text into pseudo-sentences using content-defined chunking on words."""
    words: list[str] = []
    for match in _WORD_PATTERN.finditer(text, start, end):
        words.append(match[1])
        is_boundary = xxhash.xxh3_64_intdigest(match[1]) % _CLAUSE_WORDS == 0
        if is_boundary or len(words) == _MAX_SENTENCE_WORDS or match.end() == end:
            yield _hash_sentence(start, match.end(), words)
            start, words = match.end(), []


def _extract_spans(texts: pa.Array, rule: SpanRule) -> pa.Array:
    """Return, per text, the shortest qualifying spans that start or end at each sentence.

    Together they cover every sentence of any longer span without extending past its boundaries.
    """
    text_sentences = [sentences(text) for text in each_text(texts)]
    records = np.array(
        [row for rows in text_sentences for row in rows], np.uint64
    ).reshape(-1, 4)
    starts, ends, word_counts = records[:, :3].astype(np.int32).T
    text_idx = np.repeat(np.arange(len(texts)), [len(rows) for rows in text_sentences])

    sentence_idx = np.arange(len(records))
    forward_len = rule.reach(word_counts)
    backward_len = rule.reach(word_counts[::-1])[::-1]
    backward_start = sentence_idx - backward_len + 1
    is_new = (backward_start >= 0) & (
        forward_len[np.maximum(backward_start, 0)] != backward_len
    )
    first = np.concatenate([sentence_idx, backward_start[is_new]])
    last = np.concatenate([sentence_idx + forward_len - 1, sentence_idx[is_new]])
    valid_idx = np.flatnonzero(
        text_idx[first] == np.append(text_idx, -1)[np.minimum(last, len(records))]
    )
    valid_idx = valid_idx[np.argsort(first[valid_idx], kind="stable")]
    first, last = first[valid_idx], last[valid_idx]

    hashes = np.zeros(len(first), np.uint64)
    for offset in range((last - first).max(initial=-1) + 1):
        active_idx = np.flatnonzero(first + offset <= last)
        hashes[active_idx] = (
            splitmix64(hashes[active_idx]) + records[first[active_idx] + offset, 3]
        )
    spans = pa.StructArray.from_arrays(
        [hashes.view(np.int64), starts[first], ends[last]], ["hash", "start", "end"]
    )
    span_counts = np.bincount(text_idx[first], minlength=len(texts))
    return pa.ListArray.from_arrays(sizes_to_offsets(span_counts), spans)


def _document_key() -> Column:
    return F.xxhash64("doc_id", "text")


def _find_duplicate_spans(docs: DataFrame, rule: SpanRule) -> DataFrame:
    """Return ``doc_key``, ``start`` and ``end`` for each occurrence of a span after the first."""

    @F.arrow_udf(_SPANS_SCHEMA)
    def extract_spans_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _extract_spans(chunk, rule)
                for chunk in iter_text_slices(texts, _SLICE_BYTES)
            ]
        )

    limit_arrow_batch_size(docs.sparkSession)
    hashed = docs.select(
        document_sort_key().alias("doc_order"),
        _document_key().alias("doc_key"),
        extract_spans_udf("text").alias("spans"),
    )
    spans = checkpoint(hashed).select("doc_order", "doc_key", F.inline("spans"))
    position = F.struct("doc_order", "doc_key", "start")
    hash_groups = SkewAwareGroups.of(spans, ["hash"]).with_aggregates(
        first=F.min(position)
    )
    return (
        hash_groups.rows()
        .where(position != F.col("first"))
        .select("doc_key", "start", "end")
        .distinct()
    )


def _merge_spans_per_document(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into sorted ``removed`` intervals per ``doc_key``."""
    doc_window = Window.partitionBy("doc_key").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("is_apart", F.col("start") > prev_max_end)
        .withColumn("stretch", F.count_if("is_apart").over(doc_window))
        .groupBy("doc_key", "stretch")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("doc_key")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("removed"))
    )


def remove_spans(text: str, spans: list[dict[str, int]]) -> str:
    """Remove spans from the text, keeping a span's trailing newline where it separates the rest."""
    segments = []
    position = 0
    for span in spans:
        prefix = text[position : span["start"]]
        span_text = text[span["start"] : span["end"]]
        trailing_whitespace = span_text[len(span_text.rstrip()) :]
        if span["end"] == len(text):
            prefix = prefix.rstrip()
        elif (
            "\n" in trailing_whitespace and prefix.strip() and not prefix.endswith("\n")
        ):
            prefix = prefix.rstrip() + trailing_whitespace
        segments.append(prefix)
        position = span["end"]
    return "".join(segments) + text[position:]


def remove_repeated_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Remove sentence spans from ``text`` that occur earlier in the same document or the corpus.

    Documents are ordered by ``doc_id``, nulls last, with a hash as the tiebreaker. Every row is
    returned with the deduplicated ``text``, its ``n_chars``, and the ``removed`` intervals as code
    point offsets into the original. Texts without duplicates, including null and empty ones, are
    unchanged. Rows with the same ``doc_id`` and ``text`` count as one document and get the same
    result.
    """

    @F.arrow_udf("string")
    def remove_spans_udf(texts: pa.Array, removed: pa.Array) -> pa.Array:
        pairs = zip(each_text(texts), removed.to_pylist())
        return pa.array(
            [spans and remove_spans(text, spans) for text, spans in pairs], pa.string()
        )

    merged_spans = _merge_spans_per_document(_find_duplicate_spans(docs, rule))
    joined = lookup_join(
        pack_payload(docs, doc_key=_document_key()), merged_spans, ["doc_key"], "left"
    )
    original_text = F.col(PAYLOAD_COLUMN)["text"]
    removed = F.col("removed")
    # Send only texts with duplicates to Python. The UDF is marked nondeterministic so that a
    # downstream filter does not evaluate it again.
    text_to_edit = F.when(removed.isNotNull(), original_text)
    deduplicated = joined.withColumn(
        "cut", remove_spans_udf.asNondeterministic()(text_to_edit, removed)
    )
    text = F.coalesce("cut", original_text)
    return unpack_payload(
        deduplicated,
        text=text,
        n_chars=F.coalesce(F.length(text), F.lit(0)).cast("long"),
        removed=F.coalesce(removed, F.array()),
    )
