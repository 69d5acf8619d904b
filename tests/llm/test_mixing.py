"""Test Poisson resampling against a reference inverse CDF and the target source proportions."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sensorlake.llm import queries
from sensorlake.llm.mixing import mix_sources, poisson_quantile, compute_sampling_rates
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_documents_df,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows, values


def min_count_at_level(rate, probability):
    count, cdf = -1, 0.0
    while rate and cdf < probability:
        count += 1
        cdf += math.exp(count * math.log(rate) - rate - math.lgamma(count + 1))
    return max(count, 0)


@pytest.fixture(scope="module")
def lopsided(spark):
    sources = ["big"] * 9000 + ["small"] * 1000 + [None] * 250
    return make_documents_df(spark, ["four"] * len(sources), sources=sources)


def test_poisson_quantile_matches_reference(spark):
    cases = [
        (r, u)
        for r in (0.0, 1e-9, 0.3, 1.0, 7.5, 2000.0)
        for u in (1e-12, 0.3, 0.37, 0.9999)
    ]
    quantiles_df = table(spark, cases, "rate double, level double").withColumn(
        "count", poisson_quantile(F.col("rate"), F.col("level"))
    )
    assert values(quantiles_df) == [
        (*case, min_count_at_level(*case)) for case in cases
    ]


def test_default_weights_are_proportional_to_sqrt_of_source_size(lopsided):
    expected = [(None, 1000, 1 / 9), ("big", 36_000, 6 / 9), ("small", 4000, 2 / 9)]
    assert_rows(
        values(compute_sampling_rates(lopsided)),
        [(*r, r[2] * 41_000 / r[1]) for r in expected],
    )


def test_mix_matches_target_weights_and_is_shuffled(lopsided, either_plan):
    weights = {"big": 1, "small": 3, "absent": 5}
    mixed = mix_sources(lopsided, weights, epochs=2).toPandas()
    assert len(mixed) == pytest.approx(20_500, rel=0.03)
    proportions = mixed.source.value_counts(normalize=True, dropna=False).to_dict()
    assert proportions == pytest.approx({"big": 0.25, "small": 0.75}, abs=0.015)
    assert mixed.shuffle_key.is_monotonic_increasing
    assert (mixed.source[:1000] == "big").mean() == pytest.approx(0.25, abs=0.05)

    copies = mixed[mixed.source == "small"].groupby("doc_id").copy_no
    assert (copies.nunique() == copies.max() + 1).all()
    assert copies.size().var() == pytest.approx(copies.size().mean(), rel=0.15)


def test_mix_depends_on_seed_but_not_partitioning(lopsided):
    def get_mixed_doc_ids(docs_df, seed):
        return mix_sources(docs_df, seed=seed).toArrow()["doc_id"].to_pylist()

    assert (
        get_mixed_doc_ids(lopsided, 0)
        == get_mixed_doc_ids(lopsided.repartition(7), 0)
        != get_mixed_doc_ids(lopsided, 1)
    )


def test_tiny_source_is_upsampled_to_target_weight(spark):
    docs_df = make_documents_df(spark, ["x" * 5000, "y"], sources=["big", "tiny"])
    copy_numbers = values(mix_sources(docs_df, {"tiny": 1}), "copy_no")
    assert copy_numbers == [(n,) for n in range(len(copy_numbers))]
    assert len(copy_numbers) == pytest.approx(5001, rel=0.06)


def test_handles_edge_case_rows(spark):
    texts = [*EDGE_CASE_TEXTS, "again", "again", None]
    docs_df = make_documents_df(
        spark, texts, [*range(7), None, None, 9], None, [None] * 9 + ["blank"]
    )
    mixed = mix_sources(with_conflicting_columns(docs_df), epochs=30).toArrow()
    assert_columns_preserved(mixed)
    copy_counts = Counter(values(mixed, "doc_id", "copy_no"))
    assert {doc_id for doc_id, _ in copy_counts} == {*range(7), None}
    assert all(
        count == (2 if doc_id is None else 1)
        for (doc_id, _), count in copy_counts.items()
    )
    assert mix_sources(make_documents_df(spark, [])).isEmpty()
    with pytest.raises(ValueError):
        mix_sources(docs_df, {"web": -1})


def test_epoch_size_approximates_corpus_size(spark, fleet_dir):
    corpus_size = queries.read_table(spark, fleet_dir, "documents").count()
    assert queries.mixed_sources(spark, fleet_dir).count() == pytest.approx(
        corpus_size, rel=0.12
    )
