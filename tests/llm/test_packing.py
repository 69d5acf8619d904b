"""Test tokenization against the reference tokenizer and packing against best-fit decreasing."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sensorlake.llm import packing, queries
from sensorlake.llm.packing import assemble_sequences, pack_pieces
from sensorlake.llm.tokenizing import (
    TOKEN_DTYPE,
    ByteLevelEncoder,
    tokenize_into_pieces,
    default_tokenizer_path,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_documents_df,
    table,
    with_conflicting_columns,
)
from tests.support import values

FRAGMENTS = [*" \n\t\r\x0b\x1c\x85\xa0 　aéЖ中😀1.'-́", "'s", " the", "<|endoftext|>"]


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(str(default_tokenizer_path()))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return ByteLevelEncoder(default_tokenizer_path().read_text())


def count_best_fit_decreasing_bins(lengths, capacity):
    free_spaces = []
    for length in sorted(lengths, reverse=True):
        best_fit = min(
            (space for space in free_spaces if space >= length), default=capacity
        )
        if best_fit < capacity:
            free_spaces.remove(best_fit)
        free_spaces.append(best_fit - length)
    return len(free_spaces)


def validate_and_count_sequences(packed, capacity):
    end_offsets = defaultdict(int)
    for sequence_id, offset, length in values(
        packed, "sequence_id", "offset", "length"
    ):
        assert offset == end_offsets[sequence_id] <= capacity - length
        end_offsets[sequence_id] += length
    return len(end_offsets)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_token_ids_match_reference_tokenizer(encoder, encode, texts):
    token_ids, offsets = encoder.encode(pa.array(["before", *texts])[1:])
    assert [part.tolist() for part in np.split(token_ids, offsets[1:-1])] == list(
        map(encode, texts)
    )


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        tokenize_into_pieces(
            make_documents_df(spark, []),
            default_tokenizer_path().with_name("word_bpe_49k.json"),
        )


def test_edge_case_documents_round_trip_through_packing(spark, encode):
    texts = [*EDGE_CASE_TEXTS, " a" * 15, " a" * 16, " a" * 31]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, texts, [None, *range(1, 10)], None, None)
    )
    packed_df = pack_pieces(tokenize_into_pieces(docs_df, max_tokens=16), 16)
    validate_and_count_sequences(packed_df, 16)
    sequences = dict(values(assemble_sequences(packed_df), "sequence_id", "ids"))
    tokens_by_doc = defaultdict(list)
    placements = values(
        packed_df, "doc_id", "piece", "start", "length", "sequence_id", "offset"
    )
    for doc_id, piece, start, length, sequence_id, offset in placements:
        assert start == len(tokens_by_doc[doc_id]) and (piece == 0 or length == 16)
        tokens_by_doc[doc_id].extend(
            np.frombuffer(sequences[sequence_id], TOKEN_DTYPE)[offset:][:length]
        )
    assert list(tokens_by_doc.values()) == [encode(text) + [2] for text in texts]


@pytest.mark.parametrize(("shortest", "longest"), [(1, 100), (3, 12), (20, 52)])
def test_sequence_count_is_close_to_best_fit_decreasing(
    spark, monkeypatch, shortest, longest
):
    monkeypatch.setattr(packing, "ROWS_PER_TASK", 400)
    lengths = random.Random(1).choices(range(shortest, longest + 1), k=1500)
    packed = pack_pieces(
        table(spark, enumerate(lengths), "doc_id int, length int"), 100
    ).toArrow()
    assert values(packed, "doc_id", "length") == list(enumerate(lengths))
    assert validate_and_count_sequences(
        packed, 100
    ) <= 1.01 * count_best_fit_decreasing_bins(lengths, 100)


def test_packing_uses_best_fit_and_prioritizes_longer_pieces(spark):
    packed_df = pack_pieces(
        table(spark, [(n,) for n in (55, 60, 70, 30, 29)], "length int"), 100
    )
    lengths_by_sequence = defaultdict(list)
    for sequence_id, _, length in values(packed_df, "sequence_id", "offset", "length"):
        lengths_by_sequence[sequence_id].append(length)
    assert sorted(lengths_by_sequence.values()) == [[55], [60, 29], [70, 30]]


def test_packs_every_duplicate_row(spark, hot_keys, monkeypatch):
    monkeypatch.setattr(packing, "ROWS_PER_TASK", 100)
    pieces_df = with_conflicting_columns(
        tokenize_into_pieces(make_documents_df(spark, ["a b"] * 900, [1] * 900))
    )
    packed = pack_pieces(pieces_df, 10).toArrow()
    assert_columns_preserved(packed)
    assert (len(packed), validate_and_count_sequences(packed, 10)) == (900, 300)


def test_handles_empty_input_and_rejects_invalid_lengths(spark):
    assert pack_pieces(tokenize_into_pieces(make_documents_df(spark, []))).isEmpty()
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(table(spark, [(None,), (0,), (11,), (10,)], "length int"), 10)


def test_packs_entire_corpus_with_minimal_padding(spark, fleet_dir, encode):
    expected = []
    for doc_id, text in values(
        queries.read_table(spark, fleet_dir, "documents"), "doc_id", "text"
    ):
        token_ids = np.array(encode(text) + [2], TOKEN_DTYPE)
        pieces = np.split(
            token_ids, range((len(token_ids) - 1) % 1024 + 1, len(token_ids), 1024)
        )
        expected += [
            (doc_id, n, len(piece), zlib.crc32(piece)) for n, piece in enumerate(pieces)
        ]
    packed = queries.packed_pieces(spark, fleet_dir).toArrow()
    assert values(packed, "doc_id", "piece", "length", "ids_crc32") == expected
    assert (
        validate_and_count_sequences(packed, 1024)
        < 1.01 * sum(row[2] for row in expected) / 1024
    )
