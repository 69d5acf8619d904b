"""Match each drive to another vehicle's drive by the Jaccard similarity of their routes.

A route is a set of map cells. Drives with identical cells are deduplicated into one route. A route
driven by several vehicles matches itself; otherwise it has one ``owner`` and needs another route.

MinHash LSH assigns routes to buckets. Each route is compared only with two representatives per
bucket, so the work is linear in the number of routes even in dense areas. A first pass with a few
short bands matches the popular routes. A second pass uses many more bands, including longer ones
whose buckets stay small in dense areas. The remaining routes fall back to prefix filtering on
their rarest cells, which has no false negatives. Every match is verified exactly.
"""

import math
import random
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.geo import encode_cell, tile_id, is_valid_position
from sensorlake.functions.readings import all_present
from sensorlake.schema import DRIVE_KEY
from sensorlake.session import checkpoint
from sensorlake.skew.joins import lookup_join
from sensorlake.skew.neighbours import self_join_across_owners

_NUM_MINHASHES = 96
# Band length -> band count for each LSH pass. At a similarity of 0.6, the longest bands of the
# second pass alone give two routes a 90% probability of sharing a bucket.
SEARCHES = ({3: 8}, {2: 4, 3: 16, 4: 32, 6: 48})
_TUNED_SIMILARITY = 0.6
# Prune LSH candidates whose signature agreement falls short by this many standard deviations.
_SIGNATURE_MARGIN_SIGMAS = 3.5
# Cells are compared as arrays, one per square map tile with this many cells per side.
_TILE_CELLS = 64
# Number of 64-bit words in a route's bitmap (``outline``). Each cell flips one bit.
_BITMAP_WORDS = 8


def _cell_hash_sql(seed: int) -> str:
    return f"xxhash64({seed}, cell)"


def _bitmap_word_sql(word: int) -> str:
    bit = f"pmod({_cell_hash_sql(-3)}, {64 * _BITMAP_WORDS})"
    return f"bit_xor(if({bit} div 64 = {word}, shiftleft(1L, int({bit} % 64)), 0L))"


def _drive_fingerprints(visits: DataFrame) -> DataFrame:
    """Compute each drive's cell count, 128-bit digest, MinHash signature and ``outline`` bitmap."""
    minhashes = ", ".join(
        f"hash(min({_cell_hash_sql(seed)}))" for seed in range(_NUM_MINHASHES)
    )
    return visits.groupBy("drive").agg(
        F.count("*").alias("cells"),
        F.expr(
            f"array(bit_xor({_cell_hash_sql(-1)}), bit_xor({_cell_hash_sql(-2)}))"
        ).alias("digest"),
        F.expr(f"array({minhashes})").alias("signature"),
        F.expr(
            f"array({', '.join(map(_bitmap_word_sql, range(_BITMAP_WORDS)))})"
        ).alias("outline"),
    )


def _deduplicate_routes(drives: DataFrame) -> DataFrame:
    """Return one row per cell set, with its min (``route``) and max (``last``) drive keys.

    ``owner`` is the vehicle that drove the route, or null if several did.
    """
    veh_id = F.col("route.veh_id")
    return (
        drives.groupBy("digest", "cells", "signature", "outline")
        .agg(F.min("drive").alias("route"), F.max("drive").alias("last"))
        .withColumn("owner", F.when(veh_id == F.col("last.veh_id"), veh_id))
    )


def _buckets(search: Mapping[int, int], least: float) -> Column:
    """Explode a route into one LSH bucket per band, using shorter bands if ``least`` < 0.6."""
    rng = random.Random(str(search))
    length_scale = math.log(_TUNED_SIMILARITY) / math.log(min(least, _TUNED_SIMILARITY))
    bands = (
        rng.sample(range(_NUM_MINHASHES), max(1, math.floor(length * length_scale)))
        for length, count in search.items()
        for _ in range(count)
    )
    buckets = (
        f"xxhash64({', '.join(f'signature[{i}]' for i in band)})" for band in bands
    )
    return F.expr(f"explode(array({', '.join(buckets)}))").alias("bucket")


def _jaccard(intersection_size: Column, total_cells: Column) -> Column:
    return intersection_size / (total_cells - intersection_size)


def _may_match(a: str, b: str, least: float) -> Column:
    """Return false only if two routes have the same owner or cannot reach similarity ``least``.

    The Hamming distance of their bitmaps is a lower bound on the number of differing cells.
    """
    hamming_terms = (
        f"bit_count({a}.outline[{i}] ^ {b}.outline[{i}])" for i in range(_BITMAP_WORDS)
    )
    total_cells = F.col(a)["cells"] + F.col(b)["cells"]
    max_intersection = (total_cells - F.expr(" + ".join(hamming_terms))) / 2
    is_same_owner = F.col(a)["owner"].eqNullSafe(F.col(b)["owner"])
    return ~is_same_owner & (_jaccard(max_intersection, total_cells) >= least)


def spokesman_candidates(
    seekers: DataFrame, routes: DataFrame, search: Mapping[int, int], least: float
) -> DataFrame:
    """Pair each route in ``seekers`` with the representatives of its LSH buckets that may match.

    A bucket's two representatives are chosen by hash, and have different owners if it has several.
    """
    member = F.struct("owner", "route", "cells", "outline").alias("member")
    bucket = _buckets(search, least)
    sampling_key = F.struct(
        F.hash("bucket", "member.owner"), F.hash("bucket", "member"), "member"
    )
    representatives = (
        routes.select(member, bucket)
        .groupBy("bucket")
        .agg(
            F.min(sampling_key)["member"].alias("first"),
            F.max(sampling_key)["member"].alias("second"),
        )
        .where(~F.col("first.owner").eqNullSafe(F.col("second.owner")))
    )
    return (
        lookup_join(seekers.select(member, bucket), representatives, ["bucket"])
        .withColumn("spokesman", F.explode(F.array("first", "second")))
        .where(_may_match("member", "spokesman", least))
        .select("member.route", F.col("spokesman.route").alias("match_route"))
        .distinct()
    )


def _filter_by_signature(
    candidates: DataFrame, routes: DataFrame, least: float
) -> DataFrame:
    """Keep pairs with enough equal MinHashes, and add their total cell count as ``both_cells``."""
    signatures = routes.select("route", "cells", "signature")
    num_equal = F.size(
        F.array_remove(F.zip_with("signature", "other", lambda a, b: a == b), False)
    )
    min_equal = _NUM_MINHASHES * least - _SIGNATURE_MARGIN_SIGMAS * math.sqrt(
        _NUM_MINHASHES * least * (1 - least)
    )
    return (
        candidates.join(
            signatures.toDF("match_route", "other_cells", "other"), "match_route"
        )
        .join(signatures, "route")
        .where(num_equal >= min_equal)
        .select(
            "route",
            "match_route",
            (F.col("cells") + F.col("other_cells")).alias("both_cells"),
        )
    )


def _prefix_filter_cells(
    routes: DataFrame, visits: DataFrame, least: float
) -> DataFrame:
    """Return each route's prefix: the cells that could be the rarest one shared with a match.

    ``rest`` counts the cell and the route's more frequent ones, an upper bound on the overlap.
    """
    cells = lookup_join(
        visits.toDF("route", "cell"), routes.select("route", "cells"), ["route"]
    )
    cell_frequencies = cells.groupBy("cell").count().where(F.col("count") > 1)
    frequency_window = Window.partitionBy("route").orderBy(F.desc("count"), "cell")
    return (
        lookup_join(cells, cell_frequencies, ["cell"])
        .withColumn("rest", F.row_number().over(frequency_window))
        .where(F.col("rest") / F.col("cells") >= least)
        .select("route", "cell", "rest")
    )


def rare_cell_candidates(
    seekers: DataFrame, routes: DataFrame, visits: DataFrame, least: float
) -> DataFrame:
    """Pair each route in ``seekers`` with all routes of other vehicles that pass the exact bounds.

    The overlap of two routes is at most the smaller ``rest`` of their rarest shared cell.
    """
    route_attributes = routes.select("route", "owner", "cells", "outline").join(
        seekers.select("route", F.lit(True).alias("seeking")), "route", "left"
    )
    # Routes whose ``rest`` is too small to match a route of equal size share one group. The self-join
    # skips pairs within a group, so routes that share only a major road generate no candidates.
    has_enough_overlap = _jaccard(F.col("rest"), 2 * F.col("cells")) >= least
    group_key = F.struct(
        has_enough_overlap.alias("suffices"),
        F.when(has_enough_overlap, F.col("owner")).alias("owner"),
    )
    prefix_cells = checkpoint(
        _prefix_filter_cells(routes, visits, least)
        .join(route_attributes, "route")
        .withColumn("party", group_key)
    )
    total_cells = F.col("a.cells") + F.col("b.cells")
    return (
        self_join_across_owners(prefix_cells, "cell", "party", "seeking")
        .where(_jaccard(F.least("a.rest", "b.rest"), total_cells) >= least)
        .where(_may_match("a", "b", least))
        .select(
            "a.route",
            F.col("b.route").alias("match_route"),
            total_cells.alias("both_cells"),
        )
        .distinct()
    )


def _verify_candidates(
    candidates: DataFrame, tiles: DataFrame, least: float
) -> DataFrame:
    """Return pairs whose exact Jaccard ``similarity`` is at least ``least``, in both directions."""
    intersection_size = F.sum(F.size(F.array_intersect("tile_cells", "other_cells")))
    symmetric_pairs = F.expr(
        "stack(2, route, match_route, match_route, route) AS (route, match_route)"
    )
    return (
        candidates.join(tiles.toDF("match_route", "tile", "other_cells"), "match_route")
        .join(tiles, ["route", "tile"])
        .groupBy("route", "match_route", "both_cells")
        .agg(_jaccard(intersection_size, F.col("both_cells")).alias("similarity"))
        .where(F.col("similarity") >= least)
        .select(symmetric_pairs, "similarity")
    )


def _merge_best_matches(matches: DataFrame, new_matches: DataFrame) -> DataFrame:
    return checkpoint(
        matches.unionByName(new_matches)
        .groupBy("route")
        .agg(F.max(F.struct("similarity", "match_route")).alias("best"))
        .select("route", "best.match_route", "best.similarity")
    )


def _find_route_matches(
    routes: DataFrame, visits: DataFrame, least: float
) -> DataFrame:
    """Return the most similar ``match_route`` found for each route that has a match."""
    tiles = checkpoint(
        visits.groupBy(
            F.col("drive").alias("route"), tile_id("cell", _TILE_CELLS).alias("tile")
        ).agg(F.collect_list("cell").alias("tile_cells"))
    )
    matches = routes.where(F.col("owner").isNull()).select(
        "route", F.col("route").alias("match_route"), F.lit(1.0).alias("similarity")
    )
    for band_config in SEARCHES:
        unmatched = routes.join(matches, "route", "left_anti")
        candidates = _filter_by_signature(
            spokesman_candidates(unmatched, routes, band_config, least), routes, least
        )
        matches = _merge_best_matches(
            matches, _verify_candidates(candidates, tiles, least)
        )
    unmatched = routes.join(matches, "route", "left_anti")
    candidates = rare_cell_candidates(unmatched, routes, visits, least)
    return _merge_best_matches(matches, _verify_candidates(candidates, tiles, least))


def similar_routes(
    samples: DataFrame,
    min_similarity: float = 0.6,
    min_cells: int = 5,
    cells_per_degree: int = 500,
) -> DataFrame:
    """Return each drive covering at least ``min_cells`` cells, with a match and their similarity.

    Matches are candidates for carpooling or for like-for-like vehicle comparisons. There are no
    false positives, and every drive that has a qualifying match is assigned one.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError(
            f"min_similarity must be above 0 and at most 1, got {min_similarity}"
        )
    visits = checkpoint(
        samples.where(all_present(*DRIVE_KEY) & is_valid_position())
        .select(*DRIVE_KEY, encode_cell(cells_per_degree).alias("cell"))
        .distinct()
        .select(F.struct(*DRIVE_KEY).alias("drive"), "cell")
    )
    drives = checkpoint(_drive_fingerprints(visits).where(F.col("cells") >= min_cells))
    routes = checkpoint(_deduplicate_routes(drives))
    matches = (
        _find_route_matches(routes, visits, min_similarity)
        .join(routes.select(F.col("route").alias("match_route"), "last"), "match_route")
        .join(routes.select("route", "digest"), "route")
    )
    is_same_vehicle = F.col("match_route.veh_id") == F.col("drive.veh_id")
    matched_drive = F.when(is_same_vehicle, F.col("last")).otherwise(
        F.col("match_route")
    )
    return lookup_join(drives, matches, ["digest"], "left").select(
        "drive.*",
        "cells",
        matched_drive["veh_id"].alias("match_veh_id"),
        matched_drive["trip"].alias("match_trip"),
        "similarity",
    )
