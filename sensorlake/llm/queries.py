"""Ready-to-run corpus jobs. Each takes a SparkSession and the corpus directory.

The directory contains the Parquet tables ``documents``, ``labels``, ``pages`` and ``embeddings``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm import language, toxicity
from sensorlake.llm.extraction import extract_main_text
from sensorlake.llm.jaccard_join import jaccard_join
from sensorlake.llm.mixing import mix_sources
from sensorlake.llm.packing import pack_pieces
from sensorlake.llm.pivot_search import PivotIndex, quantize
from sensorlake.llm.sentence_spans import remove_repeated_spans
from sensorlake.llm.sharding import assign_shards
from sensorlake.llm.tokenizing import tokenize_into_pieces

TOXICITY_THRESHOLD = 0.7
NUM_SHARDS = 256
NUM_NEIGHBOURS = 5
QUERY_STRIDE = 50
QUANTIZATION_SCALE = 256

# Brute-force DuckDB SQL equivalent of ``top_inner_products``.
TOP_INNER_PRODUCTS_SQL = f"""
WITH vectors AS (
    SELECT vec_id,
           list_transform(embedding, lambda x: floor({QUANTIZATION_SCALE} * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % {QUERY_STRIDE} = 0
)
SELECT query_id,
       row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= {NUM_NEIGHBOURS}
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _is_in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC32 of ``doc_id`` assigns a row to ``fold``; false for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _is_in_fold(1, 3)
    train_labels = read_table(spark, data_dir, "labels").where(~is_held_out)
    model = toxicity.train_toxicity_model(toxicity.join_labels(docs, train_labels))
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language, holding out a fifth of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _is_in_fold(0, 5)
    model = language.train_language_model(docs.where(~is_held_out))
    return language.identify_language(docs.select("doc_id", "text"), model).select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a shard."""
    return assign_shards(read_table(spark, data_dir, "documents"), range(NUM_SHARDS))


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate text spans across the corpus, keeping the first occurrence."""
    return remove_repeated_spans(read_table(spark, data_dir, "documents"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into training sequences and return each piece's placement and checksum."""
    pieces = tokenize_into_pieces(read_table(spark, data_dir, "documents"))
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one shuffled epoch, weighting each source by the square root of its size."""
    return mix_sources(read_table(spark, data_dir, "documents"))


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top-k neighbours of every 50th embedding by quantized inner product."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        F.col("vec_id").alias("id"),
        quantize(F.col("embedding"), QUANTIZATION_SCALE).alias("vector"),
    )
    queries = vectors.where(F.col("id") % QUERY_STRIDE == 0)
    return (
        PivotIndex.build(vectors)
        .search(queries, NUM_NEIGHBOURS)
        .withColumnRenamed("id", "vec_id")
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of documents linked to it."""
    clusters = jaccard_join(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return clusters.select("doc_id", "class_id", "n_links")
