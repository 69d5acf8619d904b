"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.session import checkpoint_and_aggregate, register_pickle_by_value
from sensorlake.skew.joins import lookup_join

register_pickle_by_value(__name__)


def find_local_roots(
    num_vertices: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Map vertices 0 to ``num_vertices - 1`` to their smallest reachable vertex, within one task."""
    roots = np.arange(num_vertices)
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
    return roots


def _with_min_neighbour(edges: DataFrame, endpoint_col: str) -> DataFrame:
    """Add ``lowest``, the minimum of each edge's given endpoint and that endpoint's neighbours."""
    min_neighbours = edges.groupBy(F.col("high").alias(endpoint_col)).agg(
        F.min("low").alias("lowest")
    )
    joined = lookup_join(edges, min_neighbours, [endpoint_col], "left")
    return joined.withColumn("lowest", F.coalesce("lowest", "low"))


def _contract_stars(edges: DataFrame, large_star: bool) -> tuple[DataFrame, bool]:
    """Run one large-star or small-star step; return the new edges and whether any changed."""
    changed = F.col("low") != F.col("lowest")
    high = (
        F.col("high")
        if large_star
        else F.when(changed, F.col("low")).otherwise(F.col("high"))
    )
    new_edges, any_changed = checkpoint_and_aggregate(
        _with_min_neighbour(edges, "low" if large_star else "high")
        .groupBy(high.alias("high"), "lowest")
        .agg(F.bool_or(changed).alias("moved")),
        F.bool_or("moved"),
    )
    return new_edges.select("high", F.col("lowest").alias("low")), bool(any_changed)


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``vertex`` of a two-column edge list to ``root``, the smallest in its component.

    Roots are omitted from the output. Self-loops and edges with a null endpoint are ignored.
    """
    endpoints = edges.columns
    edges = edges.select(
        F.greatest(*endpoints).alias("high"), F.least(*endpoints).alias("low")
    )
    edges = edges.where(F.col("high") != F.col("low"))
    large_star, stable_steps = True, 0
    while stable_steps < 2:
        edges, changed = _contract_stars(edges, large_star)
        large_star = not large_star
        stable_steps = 0 if changed else stable_steps + 1
    return edges.toDF("vertex", "root")
