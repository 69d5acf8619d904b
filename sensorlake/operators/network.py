"""Road network analysis on a graph of grid cells linked by observed vehicle transitions."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.clock import ms_from_previous
from sensorlake.functions.geo import GRID_SPAN, encode_cell, decode_cell, tile_id
from sensorlake.operators.drives import gps_fixes
from sensorlake.session import (
    checkpoint,
    checkpoint_and_aggregate,
    register_pickle_by_value,
)
from sensorlake.skew.groups import SkewAwareGroups
from sensorlake.skew.joins import broadcast_if_small
from sensorlake.skew.quantiles import distribution, quantile

register_pickle_by_value(__name__)

CELLS_PER_DEGREE = 200

_TILE_SIZE = 128
_NEIGHBOUR_OFFSETS = (1, GRID_SPAN - 1, GRID_SPAN, GRID_SPAN + 1)


def _cell_visits(samples: DataFrame) -> SkewAwareGroups:
    """Return the first GPS fix of each ``cell`` visit, with the previous cell in ``prev.cell``."""
    return (
        gps_fixes(samples)
        .with_columns(cell=encode_cell(CELLS_PER_DEGREE))
        .with_previous("cell")
        .where(~F.col("cell").eqNullSafe(F.col("prev.cell")))
    )


def road_cell_rank(
    samples: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the weighted PageRank of each grid cell to measure its centrality in fleet traffic.

    A score has two parts: the ``inflow`` along links, and a uniform base score that makes the
    scores sum to 1. Only the inflow has to be computed per cell.
    """
    visit_counts = checkpoint(
        _cell_visits(samples)
        .rows()
        .groupBy(F.col("prev.cell").alias("source"), "cell")
        .count()
    )
    transitions = visit_counts.where(F.col("source").isNotNull())
    cells, cell_count = checkpoint_and_aggregate(
        visit_counts.select("cell", F.lit(0).alias("count"))
        .union(transitions.select("source", "count"))
        .groupBy("cell")
        .agg(F.sum("count").alias("moves_out")),
        F.count("*"),
    )

    def key_by_source(df: DataFrame) -> DataFrame:
        return broadcast_if_small(df.withColumnRenamed("cell", "source"), cell_count)

    weight = (damping * F.col("count") / F.col("moves_out")).alias("weight")
    links = checkpoint(
        transitions.join(key_by_source(cells), "source").select(
            "source", "cell", weight
        )
    )

    inflows = cells.select("cell", F.lit(0.0).alias("inflow"))
    inflow = F.coalesce("inflow", F.lit(0.0))
    base_score = 1 / max(cell_count, 1)
    for _ in range(iterations):
        inflows, total_inflow = checkpoint_and_aggregate(
            links.join(key_by_source(inflows), "source", "left")
            .groupBy("cell")
            .agg(F.sum(F.col("weight") * (inflow + base_score)).alias("inflow")),
            F.sum("inflow"),
        )
        base_score = (1 - (total_inflow or 0.0)) / max(cell_count, 1)
    score = (inflow + base_score).alias("score")
    return cells.join(inflows, "cell", "left").select(
        *decode_cell("cell"), "moves_out", score
    )


def _shortest_times_in_tile(links: pd.DataFrame, entries: pd.DataFrame) -> pd.DataFrame:
    """Run Bellman-Ford from a tile's entry cells over the links that start in the tile."""
    cells = pd.Index(
        pd.concat([entries["cell"], links["source"], links["target"]]).unique()
    )
    source = cells.get_indexer(links["source"])
    target = cells.get_indexer(links["target"])
    cost = links["cost_ms"].to_numpy()
    travel_ms = np.full(len(cells), np.inf)
    travel_ms[cells.get_indexer(entries["cell"])] = entries["travel_ms"].to_numpy()
    while (travel_ms[source] + cost < travel_ms[target]).any():
        np.minimum.at(travel_ms, target, travel_ms[source] + cost)
    return pd.DataFrame(
        {"tile": entries["tile"].iloc[0], "cell": cells, "travel_ms": travel_ms}
    )


def _shortest_travel_times(
    links: DataFrame, origin: DataFrame, budget_ms: float
) -> DataFrame:
    """Compute shortest-path travel times from the origin, tile by tile.

    Each iteration solves whole tiles (at most eight links per cell), so the iteration count scales
    with the tiles a path crosses rather than its cells. A cell is ``pending`` when its time was
    improved from another tile, which means its own tile has to be recomputed.
    """
    links = checkpoint(links.withColumn("tile", tile_id("source", _TILE_SIZE)))
    cell_tile = tile_id("cell", _TILE_SIZE)
    best = F.min(F.struct("travel_ms", "pending"))
    candidates = origin.select(
        "cell", F.lit(0.0).alias("travel_ms"), F.lit(True).alias("pending")
    )
    while True:
        reached, pending_count = checkpoint_and_aggregate(
            candidates, F.count_if("pending")
        )
        if not pending_count:
            return reached
        frontier = reached.where("pending").withColumn("tile", cell_tile)
        updates = (
            links.join(
                broadcast_if_small(frontier.select("tile"), pending_count),
                "tile",
                "left_semi",
            )
            .groupBy("tile")
            .cogroup(frontier.groupBy("tile"))
            .applyInPandas(
                _shortest_times_in_tile, "tile bigint, cell bigint, travel_ms double"
            )
            .where(F.col("travel_ms") <= budget_ms)
            .select("cell", "travel_ms", (cell_tile != F.col("tile")).alias("pending"))
        )
        candidates = (
            updates.union(reached.withColumn("pending", F.lit(False)))
            .groupBy("cell")
            .agg(best.travel_ms.alias("travel_ms"), best.pending.alias("pending"))
        )


def travel_time_reach(samples: DataFrame, budget_ms: float = 600_000) -> DataFrame:
    """Return the cells reachable within ``budget_ms`` from the cell where most drives start.

    The cost of a link between neighbouring cells is the lower median of its observed travel times.
    """
    visits = checkpoint(
        _cell_visits(samples)
        .with_previous("cell", "timestamp_ms")
        .rows()
        .select(
            F.col("prev.cell").alias("source"),
            F.col("cell").alias("target"),
            ms_from_previous().alias("move_ms"),
        )
    )
    origin = (
        visits.where(F.col("source").isNull())
        .groupBy(F.col("target").alias("cell"))
        .count()
        .orderBy(F.desc("count"), "cell")
        .limit(1)
    )
    transitions = visits.where(
        F.abs(F.col("target") - F.col("source")).isin(*_NEIGHBOUR_OFFSETS)
    )
    transition_times = distribution(transitions, ["source", "target"], "move_ms")
    links = transition_times.agg(cost_ms=quantile("move_ms", 50))
    return _shortest_travel_times(links, origin, budget_ms).select(
        *decode_cell("cell"), "travel_ms"
    )
