"""Test language identification against a reference PPM coder and on held-out documents."""

import math
import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from sensorlake.llm import language, queries
from sensorlake.llm.language import (
    identify_language,
    filter_known_languages,
    train_language_model,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_documents_df,
    prose,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, values

RNG = random.Random(1)
TRAINING_DATA = [
    (lang, prose(RNG, 12, lang)) for lang in ("aa", "bb", "cc") for _ in range(4)
]


def reference_code_length(training, text, order):
    """Compute the PPM code length in bits, byte by byte, using escape method C with exclusions."""

    def get_context_byte_pairs(sample):
        data = b"\n" * order + sample.lower().encode()
        return [(data[i - order : i], data[i]) for i in range(order, len(data))]

    counts_by_context = defaultdict(Counter)
    for context, byte in (
        pair for sample in training for pair in get_context_byte_pairs(sample)
    ):
        for start in range(order + 1):
            counts_by_context[context[start:]][byte] += 1
    bits = 0.0
    for context, byte in get_context_byte_pairs(text):
        excluded = set()
        for counts in (
            counts_by_context[context[start:]] for start in range(order + 1)
        ):
            total = len(counts) + sum(
                n for symbol, n in counts.items() if symbol not in excluded
            )
            bits -= math.log2(counts.get(byte, len(counts)) / total) if counts else 0
            if byte in counts:
                break
            excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def training(spark):
    langs, texts = map(
        list, zip(*TRAINING_DATA, (None, "unlabelled"), ("dd", None), ("ee", ""))
    )
    return make_documents_df(spark, texts, langs=langs)


@pytest.fixture(scope="module")
def model(training):
    return train_language_model(with_conflicting_columns(training))


@pytest.mark.parametrize("order", [0, 3, 6])
def test_code_lengths_match_reference_across_chunk_boundaries(
    training, monkeypatch, order
):
    trained_model = train_language_model(training, order)
    texts = ["Kalo zürich", "", "xyz 😀\x00", prose(random.Random(2), 5, "cc")]
    monkeypatch.setattr(language, "_SLAB_BYTES", 17)
    bits, byte_counts = trained_model.code_lengths(pa.array(texts))
    assert list(trained_model.trees) == ["aa", "bb", "cc"]
    assert byte_counts.tolist() == [len(text.encode()) for text in texts]
    for lang_index, lang in enumerate(trained_model.trees):
        samples = [text for label, text in TRAINING_DATA if label == lang]
        assert bits[:, lang_index] == pytest.approx(
            [reference_code_length(samples, t, order) for t in texts]
        )


def test_edge_case_rows_get_valid_predictions(spark, model):
    rng = random.Random(3)
    mostly_bb = prose(rng, 30, "aa") + prose(rng, 40_000, "bb")
    texts = [*EDGE_CASE_TEXTS, mostly_bb, "kalomi", "kalomi"]
    docs_df = make_documents_df(
        spark, texts, ids=[*range(8), None, None], langs=None, sources=None
    )
    result = identify_language(with_conflicting_columns(docs_df), model).toArrow()
    assert_columns_preserved(result)
    predictions = values(result, "doc_id", "lang_pred", "score", "bits_per_byte")
    assert predictions[0] == predictions[1] and predictions[0][1] == "aa"
    assert predictions[2:7] == [(doc_id, "und", 0.0, None) for doc_id in range(5)]
    assert all(
        lang in model.trees and 0 < score <= 1 for _, lang, score, _ in predictions[7:]
    )
    assert predictions[-1][1] == "bb"


def test_ties_are_broken_alphabetically(spark):
    docs_df = make_documents_df(spark, ["same text"] * 2, langs=["zz", "yy"])
    predictions_df = identify_language(docs_df, train_language_model(docs_df))
    assert values(predictions_df, "lang_pred", "score") == [("yy", 0.5)] * 2


def test_empty_training_set_predicts_undetermined(spark, model):
    empty_df = make_documents_df(spark, [])
    predictions_df = identify_language(
        make_documents_df(spark, ["kalo"]), train_language_model(empty_df)
    )
    assert values(predictions_df, "lang_pred", "score") == [("und", 0.0)]
    assert identify_language(empty_df, model).isEmpty()


def test_pruned_model_distinguishes_languages(training):
    pruned_model = train_language_model(training, max_grams=60)
    texts = [prose(random.Random(4), 1, lang) for lang in pruned_model.trees]
    assert pruned_model.judge(pa.array(texts)).field("lang_pred").to_pylist() == list(
        pruned_model.trees
    )
    with pytest.raises(ValueError, match="more than 2"):
        train_language_model(training, max_languages=2)


@pytest.mark.parametrize("max_grams", [10, 60, 300])
def test_pruned_model_keeps_most_frequent_ngrams(training, max_grams):
    trees = train_language_model(training, max_grams=max_grams).trees
    for lang in ("aa", "bb", "cc"):
        texts = [
            b"\n" * 3 + text.lower().encode()
            for label, text in TRAINING_DATA
            if label == lang
        ]
        counts = Counter(
            text[i - n : i + 1]
            for text in texts
            for i in range(3, len(text))
            for n in range(4)
        )
        ranked = sorted(counts, key=lambda gram: (-counts[gram], len(gram), gram))
        expected = ranked[:max_grams] + [gram for gram in ranked if len(gram) == 1]
        retained_counts = {
            int(gram).to_bytes(level.order + 1): count
            for level in trees[lang]._levels
            for gram, count in zip(level.grams, level.counts)
        }
        assert len(ranked) > max_grams
        assert retained_counts == {gram: counts[gram] for gram in expected}


def test_filter_rejects_unknown_scripts_and_evaluates_udf_once(spark, model):
    valid_texts = [prose(random.Random(5), 2, lang) for lang in model.trees] + [
        "kalomi quay bygd"
    ]
    docs_df = make_documents_df(
        spark, [*valid_texts, None, "1 2 3", "これは日本語の文章です"]
    )
    filtered_df = filter_known_languages(docs_df, model)
    assert get_physical_plan(filtered_df, "simple").count("ArrowEvalPython") == 1
    assert (filtered_df.columns, values(filtered_df, "doc_id")) == (
        docs_df.columns,
        [(0,), (1,), (2,), (3,)],
    )


def test_accuracy_on_held_out_documents(spark, fleet_dir):
    labeled_df = queries.read_table(spark, fleet_dir, "documents")
    result = (
        queries.document_languages(spark, fleet_dir)
        .join(labeled_df, "doc_id")
        .toPandas()
    )
    held_out = result[result.held_out]
    assert len(result) == labeled_df.count() and 0.1 < len(held_out) / len(result) < 0.3
    assert (held_out.lang_pred == held_out.lang).mean() >= 0.99
