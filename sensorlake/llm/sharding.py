"""Sharding with Maglev consistent hashing (Eisenbud et al., 2016).

Each shard derives a permutation of the lookup table's slots from its ID. Slots are assigned
round-robin, with each shard taking its most preferred free slot, so slot counts differ by at most
one and few slots are reassigned when a shard is added or removed. A row's key hashes to a slot.
"""

import hashlib
import itertools
import math
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.columns import pack_payload, unpack_payload

DEFAULT_SLOTS = 65_537
MAX_SLOTS = 2**21


def _is_prime(number: int) -> bool:
    return number > 1 and all(
        number % factor for factor in range(2, math.isqrt(number) + 1)
    )


def iter_slot_preferences(shard: int, slots: int) -> Iterator[int]:
    """Yield slots in the shard's preference order. ``slots`` is prime, so each appears once."""
    digest = hashlib.sha256(str(shard).encode()).digest()
    offset = int.from_bytes(digest[:8]) % slots
    stride = int.from_bytes(digest[8:16]) % (slots - 1) + 1
    return ((offset + i * stride) % slots for i in range(slots))


def build_slot_assignments(
    shards: Sequence[int], slots: int = DEFAULT_SLOTS
) -> list[int]:
    """Return the shard assigned to each slot, independent of the order of ``shards``."""
    if slots > MAX_SLOTS or not _is_prime(slots):
        raise ValueError(f"slots must be a prime of at most {MAX_SLOTS}, got {slots}")
    if not 0 < len(set(shards)) == len(shards) <= slots:
        raise ValueError(f"shards must be between 1 and {slots} different numbers")
    assignments: list[int | None] = [None] * slots
    round_robin = itertools.cycle(
        [(shard, iter_slot_preferences(shard, slots)) for shard in sorted(shards)]
    )
    for shard, preferences in itertools.islice(round_robin, slots):
        assignments[next(slot for slot in preferences if assignments[slot] is None)] = (
            shard
        )
    return assignments


def build_lookup_table(
    spark: SparkSession, shards: Sequence[int], slots: int
) -> DataFrame:
    """Return the lookup table as a DataFrame with ``slot`` and ``shard`` columns."""
    # A single literal reaches the JVM in one call and is exploded there without any Python tasks.
    assignments_csv = F.lit(",".join(map(str, build_slot_assignments(shards, slots))))
    assignments = F.split(assignments_csv, ",").cast("array<int>")
    return spark.range(0, 1, 1, 1).select(
        F.posexplode(assignments).alias("slot", "shard")
    )


def assign_shards(
    df: DataFrame,
    shards: Sequence[int],
    key: str = "doc_id",
    slots: int = DEFAULT_SLOTS,
) -> DataFrame:
    """Add ``slot`` and ``shard`` columns based on the hash of ``key``, without a shuffle.

    Assignment depends only on the key, so equal keys (including nulls) share a shard. Keep
    ``slots`` fixed when the shards change, and at least about 100 times the number of shards.
    """
    slot = F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")
    # Safe to broadcast: the table has at most MAX_SLOTS rows.
    lookup_table = F.broadcast(build_lookup_table(df.sparkSession, shards, slots))
    sharded_df = pack_payload(df, slot=slot).join(lookup_table, "slot", "left")
    return unpack_payload(sharded_df, slot=F.col("slot"), shard=F.col("shard"))


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by ``shard``, splitting large shards across tasks."""
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
