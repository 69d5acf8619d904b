"""Pack pieces into fixed-length sequences using bulk-synchronous best-fit bin packing.

Each iteration sorts the pending pieces and the gaps (free space) of open sequences together by
descending size and sweeps over them. The gaps seen so far form a stack with the smallest on top,
and each piece takes the top one, which is its best fit. Pieces that compete for a gap are assigned
longest first. The stack is never materialized: its *level* at each row is a prefix sum, and a piece
takes the gap that last raised the stack to its level, so all levels are matched in parallel. The
gap sizes are then updated, and the process repeats until every piece is placed.
"""

from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.llm.columns import pack_payload, unpack_payload
from sensorlake.llm.tokenizing import SEQUENCE_TOKENS
from sensorlake.session import checkpoint, shuffle_partitions, stage_as_parquet
from sensorlake.skew.joins import broadcast_if_small

# Row kinds in the packing state. Gaps sort before pieces of equal size so that exact fits are found.
_GAP, _WAITING, _PLACED = range(3)

# Target rows per task. The task count is capped at the session's number of shuffle partitions.
ROWS_PER_TASK = 50_000


def _range_partition_and_sort(state: DataFrame, num_partitions: int) -> DataFrame:
    """Sort rows into sweep order, adding a partition id (``block``) and a sequential ``position``."""
    sort_keys = [F.col("kind") == _PLACED, F.desc("size"), "kind", "id"]
    sorted_df = state.repartitionByRange(
        num_partitions, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    index_cols = {
        "block": F.spark_partition_id(),
        "position": F.monotonically_increasing_id(),
    }
    return checkpoint(sorted_df.withColumns(index_cols))


def _collect_runs(sorted_df: DataFrame) -> pd.DataFrame:
    """Collect runs of equal kind and size in sweep order: at most two per size plus one per block."""
    runs = (
        sorted_df.where(F.col("kind") != _PLACED)
        .groupBy("block", "kind", "size")
        .agg(F.count("*").alias("rows"), F.min("position").alias("first"))
    )
    return runs.toArrow().to_pandas().sort_values("first")


def count_sequences_to_open(pending_counts: np.ndarray, gap_counts: np.ndarray) -> int:
    """Return a lower bound on the new sequences needed for the longest pending pieces.

    Both inputs are counts indexed by size. Shorter pieces do not open sequences yet, as they may fit
    in the space left by longer ones. Pieces at or above each size need enough token capacity in
    total and one slot each.
    """
    capacity = len(pending_counts) - 1
    sizes = np.arange(capacity + 1)
    lengths = np.flatnonzero(pending_counts)
    lower_bound = 0
    for length in lengths[capacity // lengths < 2 * (capacity // lengths[-1])]:
        token_deficit = (pending_counts - gap_counts)[length:] @ sizes[length:]
        slot_deficit = pending_counts[length:].sum() - gap_counts @ (sizes // length)
        lower_bound = max(
            lower_bound,
            -(-token_deficit // capacity),
            -(-slot_deficit // (capacity // length)),
        )
    return int(lower_bound)


def _assign_stack_levels(
    sorted_df: DataFrame, runs: pd.DataFrame, new_ids: range, capacity: int
) -> DataFrame:
    """Assign a stack ``level`` to each pending piece and each gap slot (``offer``).

    A gap has one slot for each piece of the longest pending size that fits in it, and at least one.
    """
    spark = sorted_df.sparkSession
    max_piece_size = runs["size"][runs["kind"] == _WAITING].max()
    empty_gap = {"block": -1, "kind": _GAP, "size": capacity}
    runs = pd.concat(
        [
            pd.DataFrame([empty_gap | {"rows": len(new_ids), "first": new_ids.start}]),
            runs,
        ]
    )
    runs["rise"] = np.where(
        runs["kind"] == _GAP, np.maximum(runs["size"] // max_piece_size, 1), -1
    )
    level_delta = runs["rows"] * runs["rise"]
    runs["base"] = level_delta.cumsum() - level_delta

    new_gaps = spark.range(new_ids.start, new_ids.stop).select(
        "id",
        F.col("id").alias("position"),
        *(F.lit(value).alias(name) for name, value in empty_gap.items()),
    )
    base_levels = F.broadcast(
        spark.createDataFrame(pa.Table.from_pandas(runs, preserve_index=False))
    )
    stack_height = F.col("base") + (F.col("position") - F.col("first")) * F.col("rise")
    slots = F.when(F.col("kind") == _GAP, F.sequence(F.lit(1), "rise")).otherwise(
        F.lit([0])
    )
    return (
        sorted_df.select(*new_gaps.columns)
        .union(new_gaps)
        .join(base_levels, ["block", "kind", "size"])
        .withColumn("offer", F.explode(slots))
        .select(
            "kind",
            "size",
            "id",
            "offer",
            (stack_height + F.col("offer")).alias("level"),
        )
    )


def _match_pieces_to_gaps(
    levels_df: DataFrame, num_partitions: int, capacity: int
) -> DataFrame:
    """Match pieces to gaps within each level, place the matched pieces and update the gap sizes."""
    is_gap = F.col("kind") == _GAP
    size = F.col("size")
    level_window = Window.partitionBy("level").orderBy(F.desc("size"), "kind")
    sequence_id = F.when(is_gap, F.col("id")).otherwise(F.lag("id").over(level_window))
    matched = (
        levels_df.repartition(num_partitions, "level")
        .withColumn("sequence_id", sequence_id)
        .where(F.col("offer") <= 1)
        .withColumn("group", F.coalesce("sequence_id", -1 - F.col("id")))
    )
    sequence_window = Window.partitionBy("group").orderBy(
        F.desc("kind"), F.desc("size"), "id"
    )
    unbounded_window = sequence_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # The gap sorts after its newly assigned pieces and has the largest size in the group.
    preceding_tokens = F.sum("size").over(sequence_window) - size
    is_placed = ~is_gap & F.col("sequence_id").isNotNull()
    return matched.repartition(num_partitions, "group").select(
        F.when(is_placed, _PLACED).otherwise(F.col("kind")).alias("kind"),
        F.when(is_gap, size - preceding_tokens).otherwise(size).alias("size"),
        "id",
        "sequence_id",
        (capacity - F.max("size").over(unbounded_window) + preceding_tokens).alias(
            "offset"
        ),
    )


def _pack_best_fit(
    pieces: DataFrame, count: int, capacity: int
) -> tuple[DataFrame, int]:
    """Pack pieces by ``size``; return ``sequence_id`` and ``offset`` per ``id``, and the sequence count."""
    null_long = F.lit(None).cast("long")
    state = pieces.withColumns(
        {"kind": F.lit(_WAITING), "sequence_id": null_long, "offset": null_long}
    )
    snapshots: list[DataFrame] = []
    new_ids = range(0)
    while True:
        num_partitions = min(
            1 + count // ROWS_PER_TASK, shuffle_partitions(pieces.sparkSession)
        )
        snapshots.append(_range_partition_and_sort(state, num_partitions))
        runs = _collect_runs(snapshots[-1])
        size_counts = np.zeros((2, capacity + 1), np.int64)
        np.add.at(size_counts, (runs["kind"], runs["size"]), runs["rows"])
        pending_counts = size_counts[_WAITING]
        gap_counts = size_counts[_GAP]
        if not pending_counts.any():
            break
        # Close sequences whose gap is too small for any pending piece.
        runs = runs[runs["size"] >= np.flatnonzero(pending_counts)[0]]
        new_ids = range(
            new_ids.stop,
            new_ids.stop + count_sequences_to_open(pending_counts, gap_counts),
        )
        count = int(runs["rows"].sum()) + len(new_ids)
        state = _match_pieces_to_gaps(
            _assign_stack_levels(snapshots[-1], runs, new_ids, capacity),
            num_partitions,
            capacity,
        )
    placed = reduce(DataFrame.unionByName, snapshots).where(F.col("kind") == _PLACED)
    return placed.select("id", "sequence_id", "offset"), new_ids.stop


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Bin-pack pieces by ``length``, adding a ``sequence_id`` and a contiguous ``offset``.

    Every row, including duplicates, is placed exactly once, and rows of equal length are assigned in
    input order. Raises ``ValueError`` if a length is null, below 1 or above ``capacity``. Sequence
    ids are unique but not consecutive. The iterations process only ids and sizes; other columns are
    written once.
    """
    staged = stage_as_parquet(
        pack_payload(
            pieces,
            id=F.monotonically_increasing_id(),
            size=F.col("length").cast("long"),
        ),
        "pieces",
    )
    is_short = F.col("size") < capacity
    num_rows, num_valid, num_short = staged.select(
        F.count("*"),
        F.count_if(F.col("size").between(1, capacity)),
        F.count_if(is_short),
    ).first()
    if num_valid < num_rows:
        raise ValueError(
            f"{num_rows - num_valid} pieces have no length between 1 and {capacity}"
        )

    placements, num_sequences = _pack_best_fit(
        staged.where(is_short).select("id", "size"), num_short, capacity
    )
    short_pieces = staged.where(is_short).join(
        broadcast_if_small(placements, num_short), "id"
    )
    full_pieces = staged.where(~is_short).withColumns(
        {"sequence_id": F.col("id") + num_sequences, "offset": F.lit(0).cast("long")}
    )
    return unpack_payload(
        short_pieces.unionByName(full_pieces),
        sequence_id=F.col("sequence_id"),
        offset=F.col("offset"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate each sequence's token ``ids`` and collect its pieces' ``doc_ids`` and ``offsets``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)).alias(
                "ids"
            ),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )
