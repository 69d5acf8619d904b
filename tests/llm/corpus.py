"""Helpers for building small synthetic test corpora."""

import random

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "aa": "ka lo mi tu ren sha vo pel".split(),
    "bb": "zür ich ach pf ung ei sch ö".split(),
    "cc": "да не ко ми ру ста ло ви".split(),
}

# Edge-case inputs that every operator must handle.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "12 345 !?",
    "\x00",
    "é😀 中文。句子",
    "x" * 70_000,
]

# Names that could collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = (
    """box key id size row first root hash draw rate copies removed result verdict
    doc_key a.b""".split()
)


def table(spark, rows, schema):
    """Create a multi-partition DataFrame from tuples and a DDL schema."""
    schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(schema))
    return spark.createDataFrame(arrow_table, schema).repartition(3)


def make_documents_df(spark, texts, ids=None, langs="aa", sources="web"):
    """Create a documents DataFrame. A scalar language or source applies to all rows."""

    def expand_scalar(value):
        return value if isinstance(value, list) else [value] * len(texts)

    columns = (
        ids or range(len(texts)),
        texts,
        expand_scalar(langs),
        expand_scalar(sources),
    )
    return table(
        spark, [(*row, len(row[1] or "")) for row in zip(*columns)], DOCUMENT_SCHEMA
    )


def with_conflicting_columns(df):
    """Add columns named after the operators' internal columns, each holding its own name."""
    return df.select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def assert_columns_preserved(result, replaced=()):
    """Assert that an Arrow table's conflicting columns are unchanged, except for `replaced`."""
    for name in set(CONFLICTING_COLUMN_NAMES) - set(replaced):
        assert set(result[name].to_pylist()) == {name}


def generate_words(rng: random.Random, num_words, lang="aa"):
    """Generate random words in a synthetic language."""
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(num_words)
    ]


def prose(rng: random.Random, num_sentences, lang="aa", sentence_words=9):
    """Generate random sentences in a synthetic language."""
    return " ".join(
        f"{' '.join(generate_words(rng, sentence_words, lang))}."
        for _ in range(num_sentences)
    )
