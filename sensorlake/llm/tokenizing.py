"""Tokenization of documents into pieces of token IDs no longer than a training sequence."""

import json
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sensorlake.llm.text_arrays import (
    sizes_to_offsets,
    limit_arrow_batch_size,
    iter_text_slices,
)
from sensorlake.session import register_pickle_by_value

register_pickle_by_value(__name__)

TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 2
TOKEN_DTYPE = np.dtype("<u4")

# Pre-tokenization regex that byte-level BPE applies before merging.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_ORDINARY_WORD_PATTERN = r"^[ \n]{1,4}[\pL\pM\pN\pP\pS]+$"
_MAX_ORDINARY_WORD_BYTES = 512
_SLICE_BYTES = 2**22
_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


def default_tokenizer_path() -> Path:
    """Return the path of the byte-level BPE tokenizer file in ``TOKENIZER_DIR``."""
    return Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated UTF-8 bytes, and each text's offset into it."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32)[texts.offset :][: len(texts) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words wherever a space or newline follows a visible character.

    No token crosses such a boundary. Also returns the index of each text's first word, followed by
    the total word count.
    """
    data, offsets = _get_bytes_and_offsets(texts)
    space_idx = np.flatnonzero((data[3:] == ord(" ")) | (data[3:] == ord("\n"))) + 3
    prev1, prev2, prev3 = (data[space_idx - lag] for lag in (1, 2, 3))
    # All non-ASCII whitespace has the UTF-8 lead byte C2, E1, E2 or E3.
    may_be_space = (prev2 == 0xC2) | ((prev3 >= 0xE1) & (prev3 <= 0xE3))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[space_idx[(prev1 > ord(" ")) & ~may_be_space]] = True
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return words, np.searchsorted(boundaries, offsets)


def _build_char_to_byte_map() -> dict[str, int]:
    """Map the characters of a byte-level vocabulary back to bytes.

    Printable bytes represent themselves; the rest are assigned code points starting at U+0100.
    """
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    non_printable = sorted(set(range(256)) - set(printable))
    return {chr(b): b for b in printable} | {
        chr(256 + n): b for n, b in enumerate(non_printable)
    }


class ByteLevelEncoder:
    """Byte-level BPE encoder that produces the same IDs as ``tokenizers``, several times faster.

    Each distinct word in a batch is encoded once. Ordinary words use ``tiktoken``, with the
    vocabulary as merge ranks; the rest, including added tokens, fall back to ``tokenizers``.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._added = [
            t.content for t in self._tokenizer.get_added_tokens_decoder().values()
        ]
        to_latin1 = str.maketrans(_build_char_to_byte_map())
        ranks = {
            token.translate(to_latin1).encode("latin-1"): token_id
            for token, token_id in self._tokenizer.get_vocab(
                with_added_tokens=False
            ).items()
        }
        self._fast = tiktoken.Encoding(
            "words", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self._token_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
        self._token_bytes[list(ranks.values())] = [len(token) for token in ranks]

    @staticmethod
    def check(tokenizer_json: str) -> None:
        """Validate that the tokenizer encodes words independently and its IDs follow merge order."""
        config = json.loads(tokenizer_json)
        pre_tokenizer = config["pre_tokenizer"] or {}
        model = config["model"]
        is_standard_byte_level = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
        )
        if config["normalizer"] or not is_standard_byte_level or "merges" not in model:
            raise ValueError(
                "the tokenizer must be a byte-level BPE without a normaliser"
            )
        merge_ids = [
            model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
        ]
        if merge_ids != sorted(merge_ids):
            raise ValueError("the tokenizer's ids must follow the order of its merges")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts, and each text's offset into them."""
        words, word_offsets = _pretokenize(texts)
        words = pc.dictionary_encode(words)
        ids = self._encode_words(words.dictionary).take(words.indices)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[word_offsets]

    def _encode_words(self, words: pa.Array) -> pa.Array:
        is_ordinary = pc.binary_length(words).to_numpy() <= _MAX_ORDINARY_WORD_BYTES
        is_ordinary &= np.asarray(
            pc.match_substring_regex(words, _ORDINARY_WORD_PATTERN)
        )
        for token in self._added:
            is_ordinary &= ~np.asarray(pc.match_substring(words, token))

        data, offsets = _get_bytes_and_offsets(words.filter(is_ordinary))
        ids = np.array(self._fast.encode_ordinary(data.tobytes().decode()), TOKEN_DTYPE)
        word_starts = np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), offsets)
        fast_ids = pa.ListArray.from_arrays(word_starts, ids)
        fallback_ids = [
            self._tokenizer.encode(word, add_special_tokens=False).ids
            for word in words.filter(~is_ordinary).to_pylist()
        ]
        indices = (
            np.where(
                is_ordinary,
                np.cumsum(is_ordinary),
                len(fast_ids) + np.cumsum(~is_ordinary),
            )
            - 1
        )
        return pa.concat_arrays([fast_ids, pa.array(fallback_ids, fast_ids.type)]).take(
            indices
        )


def _build_pieces_batch(
    doc_ids: pa.Array, ids: np.ndarray, sizes: np.ndarray, max_tokens: int
) -> pa.RecordBatch:
    piece_counts = -(-sizes // max_tokens)
    doc_idx = np.repeat(np.arange(len(sizes)), piece_counts)
    piece_idx = np.arange(len(doc_idx)) - sizes_to_offsets(piece_counts)[doc_idx]
    ends = sizes[doc_idx] - (piece_counts[doc_idx] - 1 - piece_idx) * max_tokens
    lengths = np.minimum(ends, max_tokens)
    byte_offsets = (sizes_to_offsets(lengths) * TOKEN_DTYPE.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "ids": pa.Array.from_buffers(pa.binary(), len(doc_idx), buffers),
        }
    )


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str | Path | None = None,
    max_tokens: int = SEQUENCE_TOKENS,
    eod_token_id: int = END_OF_DOCUMENT_ID,
) -> DataFrame:
    """Tokenize each ``text``, append ``eod_token_id``, and split into pieces of ``max_tokens``.

    Only a document's first piece can be shorter. Output rows have ``doc_id``, ``piece``
    (zero-based), ``start`` (token offset in the document), ``length`` and ``ids`` (little-endian
    32-bit integers). A null or empty text yields only ``eod_token_id``. Each input row is a
    separate document, regardless of ``doc_id``. The tokenizer file is read on the driver and
    serialized with the tasks.
    """
    if max_tokens < 1:
        raise ValueError(f"max_tokens must be at least 1, got {max_tokens}")
    tokenizer_json = Path(tokenizer_path or default_tokenizer_path()).read_text(
        encoding="utf-8"
    )
    ByteLevelEncoder.check(tokenizer_json)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or ByteLevelEncoder(tokenizer_json)
            row_offset = 0
            for texts in iter_text_slices(batch["text"], _SLICE_BYTES):
                ids, offsets = encoder.encode(texts.cast(pa.string()))
                ids_with_eod = np.insert(ids, offsets[1:], eod_token_id)
                sizes = np.diff(offsets).astype(np.int64) + 1
                yield _build_pieces_batch(
                    batch["doc_id"][row_offset:], ids_with_eod, sizes, max_tokens
                )
                row_offset += len(texts)

    limit_arrow_batch_size(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        tokenize_batches, _PIECES_SCHEMA
    )
