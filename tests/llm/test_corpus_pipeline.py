"""Test the output of each pipeline stage on a synthetic corpus with edge-case rows."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from sensorlake.session import stage_as_parquet
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_documents_df,
    prose,
    with_conflicting_columns,
)
from tests.support import values

RNG = random.Random(1)
CLEAN_TEXTS = [prose(RNG, 30, "aa" if i % 2 else "bb") for i in range(60)]
OWN = prose(RNG, 30)
PASSAGE = " ".join(CLEAN_TEXTS[1].split()[:54])
INJECTED_TEXTS = {
    **dict(enumerate(EDGE_CASE_TEXTS[:5], start=100)),
    200: CLEAN_TEXTS[3],
    201: f"{CLEAN_TEXTS[5]} kalo.",
    300: f"{OWN}\n{PASSAGE}",
    301: PASSAGE,
    400: prose(RNG, 2000),
    None: prose(RNG, 30),
}


@pytest.fixture(scope="module")
def outputs(spark):
    ids = [*range(60), 7, *INJECTED_TEXTS]
    texts = [*CLEAN_TEXTS, CLEAN_TEXTS[7], *INJECTED_TEXTS.values()]
    langs = ["bb", "aa"] * 30 + [None] * (len(ids) - 60)
    sources = ["rare"] * 6 + [None] * (len(ids) - 6)
    docs_df = with_conflicting_columns(
        make_documents_df(spark, texts, ids, langs, sources)
    )
    tables = [docs_df.toArrow()]
    for name, stage in corpus_pipeline.STAGES:
        docs_df = stage_as_parquet(stage(spark, docs_df, ""), name)
        tables.append(docs_df.toArrow())
    return tables


def count_doc_ids(output):
    return Counter(output["doc_id"].to_pylist())


def test_all_stages_except_last_preserve_input_schema(outputs):
    for output in outputs[1:-1]:
        assert output.column_names == outputs[0].column_names
        assert output.schema.types == outputs[0].schema.types
        assert_columns_preserved(output)


def test_language_filter_drops_only_unidentified_documents(outputs):
    assert count_doc_ids(outputs[0]) - count_doc_ids(outputs[1]) == Counter(
        range(100, 105)
    )


def test_deduplication_drops_only_later_duplicates(outputs):
    assert count_doc_ids(outputs[1]) - count_doc_ids(outputs[2]) == Counter(
        [7, 200, 201]
    )


def test_passage_deduplication_removes_only_repeated_passage(outputs):
    expected = dict(values(outputs[2], "doc_id", "text")) | {300: OWN}
    del expected[301]
    rows = values(outputs[3], "doc_id", "text", "n_chars")
    assert rows == [(doc_id, text, len(text)) for doc_id, text in expected.items()]


def test_mixing_upsamples_rare_source(outputs):
    assert set(values(outputs[4])) <= set(values(outputs[3]))
    assert outputs[4]["source"].to_pylist().count("rare") > 12


def test_packing_includes_every_sampled_copy(outputs):
    first_piece_doc_ids = (
        doc_id for doc_id, piece in values(outputs[5], "doc_id", "piece") if piece == 0
    )
    assert Counter(first_piece_doc_ids) == count_doc_ids(outputs[4])


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    make_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
