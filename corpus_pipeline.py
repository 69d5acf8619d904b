"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. Every stage returns documents except the last,
which returns chunks of token ids with their positions in the packed sequences.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.jaccard_join import drop_near_duplicates
from sensorlake.llm.language import filter_known_languages, train_language_model
from sensorlake.llm.mixing import mix_sources
from sensorlake.llm.packing import pack_pieces
from sensorlake.llm.queries import read_table
from sensorlake.llm.sentence_spans import remove_repeated_spans
from sensorlake.llm.tokenizing import tokenize_into_pieces
from sensorlake.session import stage_as_parquet


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language identifier on the corpus and drop documents it can't confidently classify.

    Texts that are null, empty or contain no letters are dropped. A null ``lang`` alone does not
    drop a document, but if no document has a ``lang``, no language is known and all are dropped.
    """
    return filter_known_languages(docs, train_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occurred earlier, and drop documents that become empty as a result."""
    is_fully_removed = (F.size("removed") > 0) & (F.col("n_chars") == 0)
    # Nest the input columns in a struct so they can't collide with the operator's `removed` column.
    deduplicated = remove_repeated_spans(
        docs.select("doc_id", "text", F.struct("*").alias("row"))
    )
    columns = (
        F.col(name) if name in ("text", "n_chars") else F.col("row")[name].alias(name)
        for name in docs.columns
    )
    return deduplicated.where(~is_fully_removed).select(*columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample small sources, downsample large ones and shuffle. Copies keep their ``doc_id``."""
    nested_docs = docs.select("doc_id", "text", "source", F.struct("*").alias("row"))
    return mix_sources(nested_docs).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize all rows, including duplicates and empty texts, and pack them into sequences."""
    return pack_pieces(tokenize_into_pieces(docs))


STAGES = [
    ("language_id", filter_languages),
    ("jaccard_join", remove_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("source_mixing", mix),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, saving each result to the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stage_as_parquet(stage(spark, docs, sf_dir), name)
    return docs
