"""Cluster frequent stop locations into hotspots using connected components on a grid.

Components are labelled within each tile. A component can only span tiles through cells on a tile
edge, so only those cells are passed to the next level of larger tiles. The maximum number of passes
is independent of component size, and task size is bounded by tile geometry, not by data volume.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.geo import (
    GRID_SPAN,
    encode_cell,
    decode_cell,
    is_on_tile_edge,
    tile_id,
    is_valid_position,
)
from sensorlake.functions.readings import all_present
from sensorlake.schema import DRIVE_KEY
from sensorlake.session import checkpoint, register_pickle_by_value
from sensorlake.skew.groups import SkewAwareGroups

register_pickle_by_value(__name__)

CELLS_PER_DEGREE = 500

# Each size is a multiple of the previous one, and the last covers the whole grid.
_TILE_SIZES = (2**7, 2**11, 2**15, GRID_SPAN)
_FORWARD_NEIGHBOUR_OFFSETS = (1, GRID_SPAN - 1, GRID_SPAN, GRID_SPAN + 1)


def _connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node id in each node's component, given edges from ``src`` to ``dst``."""
    root = np.arange(num_nodes)
    while not np.array_equal(root[src], root[dst]):
        smaller, larger = np.sort([root[src], root[dst]], axis=0)
        np.minimum.at(root, larger, smaller)
        while not np.array_equal(root, root[root]):
            root = root[root]
    return root


def _merge_adjacent_labels(tile: pd.DataFrame) -> pd.DataFrame:
    """Merge the labels of adjacent cells in a tile, adding each component's minimum as ``merged``."""
    labels, node_ids = np.unique(tile["label"].to_numpy(), return_inverse=True)
    cell_ids = pd.Index(tile["cell"])
    neighbour_idx = np.concatenate(
        [
            cell_ids.get_indexer(cell_ids + offset)
            for offset in _FORWARD_NEIGHBOUR_OFFSETS
        ]
    )
    src = np.tile(node_ids, len(_FORWARD_NEIGHBOUR_OFFSETS))
    root = _connected_components(
        len(labels),
        src[neighbour_idx >= 0],
        node_ids[neighbour_idx[neighbour_idx >= 0]],
    )
    return tile.assign(merged=labels[root[node_ids]])


def _label_connected_cells(cells: DataFrame, tile_sizes: tuple[int, ...]) -> DataFrame:
    """Add a ``merged`` column with the smallest ``label`` in each cell's connected component."""
    size, larger_sizes = tile_sizes[0], tile_sizes[1:]
    tiled = cells.withColumn("tile", tile_id("cell", size))
    schema = tiled.withColumn("merged", F.col("label")).schema
    merged = checkpoint(
        tiled.groupBy("tile").applyInPandas(_merge_adjacent_labels, schema)
    )
    edge_cells = merged.where(is_on_tile_edge("cell", size)).select(
        "cell", F.col("merged").alias("label")
    )
    if not larger_sizes or edge_cells.isEmpty():
        return merged
    label_mapping = (
        _label_connected_cells(edge_cells, larger_sizes)
        .select("label", "merged")
        .distinct()
    )
    return (
        merged.join(label_mapping.toDF("merged", "across_tiles"), "merged", "left")
        .withColumn("merged", F.coalesce("across_tiles", "merged"))
        .drop("across_tiles")
    )


def stop_hotspots(samples: DataFrame, min_drives: int = 2) -> DataFrame:
    """Return grid cells where at least ``min_drives`` drives stopped, labelled with their hotspot.

    A hotspot is a set of such cells that are adjacent, including diagonally, and is identified by
    its smallest cell.
    """
    stop_cells = (
        samples.where(
            all_present(*DRIVE_KEY) & (F.col("speed_kmh") == 0) & is_valid_position()
        )
        .groupBy(encode_cell(CELLS_PER_DEGREE).alias("cell"))
        .agg(F.count_distinct(*DRIVE_KEY).alias("drives"))
        .where(F.col("drives") >= min_drives)
        .withColumn("label", F.col("cell"))
    )
    hotspot_cols = decode_cell("merged", ("hotspot_y", "hotspot_x"))
    return (
        SkewAwareGroups.of(_label_connected_cells(stop_cells, _TILE_SIZES), ["merged"])
        .with_aggregates(hotspot_cells=F.count("*"))
        .rows()
        .select(*decode_cell("cell"), "drives", *hotspot_cols, "hotspot_cells")
    )
