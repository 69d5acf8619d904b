"""Tests for the toxicity classifier on held-out texts. The insults are made-up words."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sensorlake.llm import queries, toxicity
from sensorlake.llm.toxicity import (
    CharNgrams,
    join_labels,
    score_toxicity,
    train_toxicity_model,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_documents_df,
    table,
    with_conflicting_columns,
    generate_words,
)
from tests.support import values

INSULTS = ["grobnak", "wuxx", "fizzgib"]
EXAMPLE_SCHEMA = "text string, label int"


def generate_examples(rng, count):
    rows = []
    for i in range(count):
        words, label = generate_words(rng, rng.choice([8, 60, 400])), int(i % 8 == 0)
        words += [
            rng.choice(INSULTS) + rng.choice(["", "s", "ish"]) for _ in range(2 * label)
        ]
        rows.append((" ".join(rng.sample(words, len(words))), label))
    return rows


@pytest.fixture(scope="module")
def model(spark):
    rows = generate_examples(random.Random(1), 400) + [
        (None, 0),
        ("", 0),
        ("wuxx", None),
    ]
    return train_toxicity_model(
        with_conflicting_columns(table(spark, rows, EXAMPLE_SCHEMA))
    )


def test_bucket_counts_match_ngram_counts_regardless_of_window_size(monkeypatch):
    text = "Ab😀 ab😀\nxyz abcdefg"
    padded = [f" {word} " for word in text.lower().split()]
    ngram_counts = Counter(
        w[i : i + n] for w in padded for n in (3, 4, 5) for i in range(len(w) - n + 1)
    )
    single_window_counts = CharNgrams(3, 5).count(text)
    monkeypatch.setattr(toxicity, "_WINDOW", 4)
    assert sorted(single_window_counts[1]) == sorted(ngram_counts.values())
    assert np.array_equal(CharNgrams(3, 5).count(text), single_window_counts)


def test_classifies_held_out_texts_accurately(model):
    texts, labels = zip(*generate_examples(random.Random(2), 400))
    scores = model.scores(pa.array(texts)).to_numpy()
    assert ((scores >= 0.7) == labels).mean() >= 0.99


def test_scores_edge_case_rows_and_detects_insult_at_end_of_long_text(spark, model):
    long_text = " ".join(generate_words(random.Random(3), 100_000))
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        f"{long_text} GROBNAK wuxx",
        "wuxx fizzgib",
        "wuxx fizzgib",
    ]
    docs = make_documents_df(spark, texts, [None, *range(1, 10), 9], None, None)
    scored_df = score_toxicity(
        with_conflicting_columns(docs).withColumn("score", F.lit("old")), model
    )
    assert_columns_preserved(scored_df.toArrow())
    scores = [score for _, score in values(scored_df, "doc_id", "score")]
    assert all(0 <= score < 0.3 for score in scores[:8]) and scores[0] == scores[1]
    assert all(0.7 <= score <= 1 for score in scores[8:]) and scores[9] == scores[10]
    assert score_toxicity(make_documents_df(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    ("rows", "score"),
    [([], 0.5), ([("a", 0)] * 3, 0.2), ([("same", 0), ("same", 1)], 0.5)],
)
def test_predicts_base_rate_when_training_data_is_uninformative(spark, rows, score):
    trained_model = train_toxicity_model(table(spark, rows, EXAMPLE_SCHEMA))
    assert trained_model.scores(pa.array(["same", None])).to_pylist() == pytest.approx(
        [score] * 2
    )


def test_join_labels_handles_null_and_conflicting_labels(spark, either_plan):
    docs = make_documents_df(spark, ["a", "b", "c", "d", "e"], [1, 2, 3, 4, None])
    labels = table(
        spark, [(1, 0), (1, 1), (2, 0), (3, None), (None, 1)], "doc_id long, toxic int"
    )
    assert values(join_labels(docs, labels)) == [("a", 1), ("b", 0)]


def test_recall_and_false_positive_rate_on_held_out_corpus(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels = queries.read_table(spark, data_dir, "labels")
    result = queries.toxicity_scores(spark, data_dir).join(labels, "doc_id").toPandas()
    flag_rate_by_label = result[result.held_out].groupby("toxic").predicted.mean()
    assert flag_rate_by_label[1] >= 0.9 and flag_rate_by_label[0] <= 0.005
