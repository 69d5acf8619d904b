"""Test prefix hashes against direct string comparison."""

from os.path import commonprefix

import pytest
from hypothesis import given
from hypothesis import strategies as st

from sensorlake.llm.fingerprints import (
    BASES,
    MODULI,
    PowerTable,
    PrefixHashes,
    prefix_similarity,
    with_common_extension,
    with_fingerprints,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_documents_df,
    table,
    with_conflicting_columns,
)
from tests.support import values

POWERS = PowerTable()
TEXTS = st.text("ab\x00😀", max_size=40)


def build_prefix_hashes(text):
    return PrefixHashes(text, POWERS)


@given(TEXTS, TEXTS, st.integers(0, 45), st.integers(0, 45))
def test_common_extension_matches_direct_comparison(
    text, other_text, start, other_start
):
    expected = len(commonprefix([text[start:], other_text[other_start:]]))
    assert (
        build_prefix_hashes(text).common_extension(
            start, build_prefix_hashes(other_text), other_start
        )
        == expected
    )


@given(TEXTS, TEXTS, TEXTS)
def test_prefix_similarity_is_close_lower_bound_on_common_prefix_ratio(
    prefix, suffix, other_suffix
):
    text = prefix + suffix
    other_text = prefix + other_suffix
    similarity = prefix_similarity(
        build_prefix_hashes(text).fingerprint(),
        build_prefix_hashes(other_text).fingerprint(),
    )
    prefix_ratio = (
        1
        if text == other_text
        else len(commonprefix([text, other_text])) / max(len(text), len(other_text))
    )
    assert prefix_ratio * 8 / 9 - 1e-12 <= similarity <= prefix_ratio


def test_span_hash_matches_polynomial_hash_on_long_text():
    text = "".join(chr(0x10FFFF - i * i % 1000) for i in range(50_000))
    hashes = build_prefix_hashes(text)
    high_hash, low_hash = (
        sum((ord(c) + 1) * pow(base, i, modulus) for i, c in enumerate(text[20_000:]))
        % modulus
        for base, modulus in zip(BASES, MODULI)
    )
    assert hashes.span_hash(20_000, 30_000) == high_hash << 31 | low_hash
    assert hashes.spans_equal(7, hashes, 33_007, 16_000)
    assert not hashes.spans_equal(7, hashes, 33_008, 16_000)
    with pytest.raises(IndexError):
        hashes.span_hash(49_999, 2)


def test_edit_at_any_position_changes_fingerprint():
    text = "x" * 40_000
    variants = [
        text,
        text + "\x00",
        *(text[:i] + "y" + text[i + 1 :] for i in (0, 16_384, 39_999)),
    ]
    assert len(
        {build_prefix_hashes(variant).fingerprint() for variant in variants}
    ) == len(variants)


def test_handles_edge_case_and_duplicate_rows(spark):
    docs_df = make_documents_df(
        spark, EDGE_CASE_TEXTS * 2, ids=[None] * 2 * len(EDGE_CASE_TEXTS)
    )
    result = with_fingerprints(with_conflicting_columns(docs_df)).toArrow()
    assert_columns_preserved(result)
    assert len(result) == 2 * len(EDGE_CASE_TEXTS)
    for text, fingerprint in values(result, "text", "fingerprint"):
        assert fingerprint == build_prefix_hashes(text or "").fingerprint()
    assert with_fingerprints(make_documents_df(spark, [])).isEmpty()


def test_compares_text_columns_per_row(spark):
    rows = [
        (1, "abcdef", 1, "abcxbcd", 4),
        (2, None, 0, "", 0),
        (3, "a", None, None, 9),
    ]
    pairs_df = table(
        spark,
        rows,
        "id int, text string, start int, other_text string, other_start int",
    )
    result_df = with_common_extension(with_fingerprints(pairs_df, other="other_text"))
    assert values(result_df, "id", "near_other", "other_prefix", "extension") == [
        (1, 3 / 7, 3, 3),
        (2, 1.0, 0, 0),
        (3, 0.0, 0, 0),
    ]
