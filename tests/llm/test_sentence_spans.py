"""Tests for repeated span removal, checked against a brute-force search over all sentence spans."""

import random

import pytest

from sensorlake.llm import queries
from sensorlake.llm.sentence_spans import SpanRule, remove_repeated_spans, sentences
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_documents_df,
    prose,
    with_conflicting_columns,
    generate_words,
)
from tests.support import values


def reference_retained_words(corpus, rule):
    """Return the words outside repeated spans for each document, given as a list of sentences."""
    seen, results = set(), []
    for doc_sentences in corpus:
        duplicate_indices = set()
        for start in range(len(doc_sentences)):
            for stop in range(start + 1, len(doc_sentences) + 1):
                span = tuple(doc_sentences[start:stop])
                word_count = len(" ".join(span).split())
                if word_count >= (
                    rule.min_words if len(span) >= rule.sentences else rule.long_words
                ):
                    duplicate_indices.update(range(start, stop) if span in seen else ())
                    seen.add(span)
        results.append(
            " ".join(
                s for i, s in enumerate(doc_sentences) if i not in duplicate_indices
            ).split()
        )
    return results


def get_deduplicated_texts(docs, rule=SpanRule()):
    return [
        text for _, text in values(remove_repeated_spans(docs, rule), "doc_id", "text")
    ]


def test_splits_sentences_on_terminal_punctuation_and_line_breaks():
    text = 'One, v1.2 here! "Two."  Three\n\n四。五？ six'
    assert [text[start:end] for start, end, *_ in sentences(text)] == [
        "One, v1.2 here! ",
        '"Two."  ',
        "Three\n\n",
        "四。",
        "五？ ",
        "six",
    ]


@pytest.mark.parametrize("rule", [SpanRule(), SpanRule(2, 1, 1000)])
def test_span_removal_matches_brute_force(spark, either_plan, rule):
    rng = random.Random(1)
    sentence_pool = [
        prose(rng, 1, sentence_words=n) for n in (2, 2, 3, 4, 5, 7, 9, 12, 16, 19, 30)
    ]
    corpus = [rng.choices(sentence_pool, k=rng.randint(0, 14)) for _ in range(70)]
    result = get_deduplicated_texts(
        make_documents_df(spark, [" ".join(doc) for doc in corpus]), rule
    )
    assert [text.split() for text in result] == reference_retained_words(corpus, rule)


def test_keeps_repeated_passage_only_in_first_document(spark):
    rng = random.Random(2)
    passage = prose(rng, 6)
    short_line = "Yes. No. Maybe so."
    unique_texts = [prose(rng, 4) for _ in range(6)]
    texts = [
        f"{unique_texts[0]} {passage.replace(' ', '  ')}\n{unique_texts[1]}",
        f"{short_line}\n{unique_texts[2]}\n{passage}",
        f"{passage}\n{unique_texts[3]}",
        f"{short_line}\n{unique_texts[4]} ",
        passage,
    ]
    result = remove_repeated_spans(
        make_documents_df(spark, texts, ids=[5, 6, 1, 7, None])
    ).toArrow()
    assert values(result, "doc_id", "text") == [
        (None, ""),
        (1, texts[2]),
        (5, f"{unique_texts[0]}\n{unique_texts[1]}"),
        (6, f"{short_line}\n{unique_texts[2]}"),
        (7, texts[3]),
    ]
    assert all(
        len(text) == n_chars for text, n_chars in values(result, "text", "n_chars")
    )
    removed_spans = dict(
        zip(result["doc_id"].to_pylist(), result["removed"].to_pylist())
    )
    assert removed_spans[6] == [
        {"start": texts[1].index(passage), "end": len(texts[1])}
    ]


def test_removes_duplicate_at_end_of_long_text(spark):
    rng = random.Random(3)
    body = "😀 " + prose(rng, 40_000)
    long_sentence = " ".join(generate_words(rng, 51)) + "."
    assert get_deduplicated_texts(
        make_documents_df(spark, [f"{long_sentence} {body} {long_sentence}"])
    ) == [f"{long_sentence} {body}"]


def test_detects_repeated_passage_in_unpunctuated_text(spark):
    rng = random.Random(5)
    passage = [f"{word}{i}" for i, word in enumerate(generate_words(rng, 120))]
    doc_words = [
        generate_words(rng, 70) + passage + generate_words(rng, 70) for _ in range(2)
    ]
    first, second = (
        text.split()
        for text in get_deduplicated_texts(
            make_documents_df(spark, list(map(" ".join, doc_words)))
        )
    )
    assert first == doc_words[0]
    assert [word for word in second if word not in passage] == doc_words[1][
        :70
    ] + doc_words[1][-70:]
    assert len(set(second) & set(passage)) < 30


def test_handles_edge_case_and_duplicate_rows(spark):
    passage = prose(random.Random(4), 5)
    docs = make_documents_df(
        spark, [*EDGE_CASE_TEXTS, passage, passage], [*range(7), 7, 7], None, None
    )
    result = remove_repeated_spans(with_conflicting_columns(docs)).toArrow()
    assert_columns_preserved(result, replaced=["removed"])
    assert values(result, *docs.columns) == values(docs)
    same_id_texts = get_deduplicated_texts(
        make_documents_df(spark, [f"A. {passage}", f"B. {passage}"], ids=[1, 1])
    )
    assert sorted(passage in text for text in same_id_texts) == [False, True]
    assert get_deduplicated_texts(make_documents_df(spark, [])) == []


def test_duplicate_corpus_documents_become_empty(spark, fleet_dir):
    before = values(queries.read_table(spark, fleet_dir, "documents"), "doc_id", "text")
    after = values(queries.texts_without_repeats(spark, fleet_dir), "doc_id", "text")
    first_id_by_text = {text: doc_id for doc_id, text in reversed(before)}
    duplicate_ids = {
        i
        for i, text in before
        if first_id_by_text[text] != i and len(text.split()) >= 30
    }
    assert duplicate_ids and all(
        text == "" for doc_id, text in after if doc_id in duplicate_ids
    )
    assert len(set(before) & set(after)) > 0.75 * len(before)
