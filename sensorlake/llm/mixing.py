"""Mix data sources to target weights using Poisson resampling.

A source's sampling *rate* is its target size divided by its actual size. Each document's copy count
is drawn from a Poisson distribution with that mean, which covers both downsampling and upsampling.
The draw evaluates the inverse CDF at a hash of the document, so task retries are deterministic.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.columns import PAYLOAD_COLUMN, pack_payload, unpack_payload
from sensorlake.session import checkpoint_and_aggregate, shuffle_partitions
from sensorlake.skew.joins import lookup_join

COPIES_PER_TASK = 64

_TAIL_DEVIATIONS = 10


def _hash_to_uniform(hash_col: Column) -> Column:
    """Map a 64-bit hash to the open interval (0, 1), preserving order."""
    return (F.shiftright(hash_col, 12) + 2**51 + 0.5) / 2**52


def poisson_quantile(rate: Column, probability: Column) -> Column:
    """Return the smallest count at which the Poisson CDF with mean ``rate`` reaches ``probability``.

    Terms are computed in log space to avoid underflow at large rates. The truncated tail mass is
    smaller than the spacing of doubles near 1.
    """
    max_count = F.ceil(rate + _TAIL_DEVIATIONS * (F.sqrt(rate) + 1)).cast("int")

    def make_state(log_term: Column, prev_mass: Column, count: Column) -> Column:
        mass = prev_mass + F.exp(log_term)
        return F.struct(
            log_term.alias("log_term"), mass.alias("mass"), count.alias("count")
        )

    def add_term(acc: Column, k: Column) -> Column:
        count = F.when(acc["mass"] < probability, k).otherwise(acc["count"])
        return make_state(acc["log_term"] + F.log(rate / k), acc["mass"], count)

    result = F.aggregate(
        F.sequence(F.lit(1), max_count),
        make_state(-rate, F.lit(0.0), F.lit(0)),
        add_term,
    )
    return F.when(rate > 0, result["count"]).otherwise(0)


def _source_weight(weights: Mapping[str | None, float]) -> Column:
    if not all(0 <= weight < math.inf for weight in weights.values()):
        raise ValueError("weights must be finite and at least 0")
    weight = F.when(F.col("source").isNull(), float(weights.get(None, 0)))
    for source in sorted(weights.keys() - {None}):
        weight = weight.when(F.col("source") == source, float(weights[source]))
    return weight.otherwise(0.0)


def compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
) -> DataFrame:
    """Compute the size in ``chars``, target ``share`` and sampling ``rate`` of each ``source``.

    The target size of the mix is ``epochs`` times the corpus size, in characters. Shares are
    proportional to ``weights`` if given (unlisted sources get 0), and otherwise to source size
    raised to ``1 / temperature``. Null is treated as a regular source. A source with no text has
    rate 0. The shares of empty or missing sources are redistributed among the others.
    """
    if not (temperature > 0 and 0 <= epochs < math.inf):
        raise ValueError("temperature must be above 0 and epochs finite and at least 0")
    chars = F.col("chars")
    target_weight = (
        F.pow(chars, 1 / temperature) if weights is None else _source_weight(weights)
    )
    source_stats, totals = checkpoint_and_aggregate(
        docs.groupBy("source")
        .agg(F.coalesce(F.sum(F.length("text")), F.lit(0)).alias("chars"))
        .withColumn("weight", F.when(chars > 0, target_weight).otherwise(0.0)),
        F.struct(F.sum("chars").alias("chars"), F.sum("weight").alias("weight")),
    )
    share = F.col("weight") / (totals.weight or 1.0)
    rate = share * epochs * (totals.chars or 0) / F.greatest(chars, F.lit(1))
    return source_stats.select(
        "source", "chars", share.alias("share"), rate.alias("rate")
    )


def resample_documents(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Poisson-resample each document at its source's ``rate`` and shuffle the resulting copies.

    Adds a zero-based ``copy_no`` and a ``shuffle_key``, by which the output is globally sorted.
    The random draw depends only on ``doc_id``, ``text`` (both nullable) and ``seed``, so duplicate
    rows get the same number of copies. Sources without a rate are dropped.
    """
    num_partitions = shuffle_partitions(docs.sparkSession)
    source_key = F.xxhash64("source")
    with_counts = lookup_join(
        pack_payload(
            docs, source_key=source_key, draw=F.xxhash64(F.lit(seed), "doc_id", "text")
        ),
        rates.select(source_key.alias("source_key"), "rate"),
        ["source_key"],
    ).select(
        PAYLOAD_COLUMN,
        "draw",
        poisson_quantile(F.col("rate"), _hash_to_uniform(F.col("draw"))).alias(
            "copies"
        ),
    )

    last_copy = F.col("copies") - 1
    chunk_starts = F.when(
        last_copy >= 0, F.sequence(F.lit(0), last_copy, F.lit(COPIES_PER_TASK))
    )
    chunks = with_counts.withColumn("first", F.explode(chunk_starts))
    if not rates.where(F.col("rate") > COPIES_PER_TASK).isEmpty():
        # Repartition so heavy upsampling of a small source does not skew the few tasks that read it.
        chunks = chunks.repartition(num_partitions, "draw", "first")
    copy_numbers = F.sequence(
        "first", F.least(last_copy, F.col("first") + COPIES_PER_TASK - 1)
    )
    copies = chunks.withColumn("copy_no", F.explode(copy_numbers))
    resampled = unpack_payload(
        copies, copy_no=F.col("copy_no"), shuffle_key=F.xxhash64("draw", "copy_no")
    )
    # Keys are uniformly distributed, so equal-width ranges are balanced without a sampling pass.
    partition_id = (_hash_to_uniform(F.col("shuffle_key")) * num_partitions).cast("int")
    return resampled.repartitionById(num_partitions, partition_id).sortWithinPartitions(
        "shuffle_key"
    )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Resample documents at the rates from ``compute_sampling_rates``; an empty corpus stays empty."""
    return resample_documents(
        docs, compute_sampling_rates(docs, weights, temperature, epochs), seed
    )
