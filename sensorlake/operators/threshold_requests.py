"""Batch-process requests for threshold-based reports, each with its own parameters.

Samples are never expanded per request, threshold or day range. A group's totals change only at the
thresholds that fall between its readings, so they are computed once per range of thresholds.
Threshold and day ranges are decomposed into a few aligned blocks, each block keeps only its top N
rows, and each distinct query (the ``question`` column) merges the top rows of its blocks. Day
blocks pay off only when many queries share them, so queries for rarely requested vehicles are
joined directly to the totals instead.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from sensorlake.functions.engine import is_moving
from sensorlake.functions.numeric import round_half_up
from sensorlake.functions.readings import is_above, finite, all_present
from sensorlake.operators.events import SPEEDING_GROUP_KEY, most_first
from sensorlake.operators.requests import valid_requests
from sensorlake.parameters import EVENT_LIMIT, HIGH_RPM, MAX_EVENT_LIMIT, SPEEDING_KMH
from sensorlake.schema import DRIVE_KEY
from sensorlake.session import checkpoint
from sensorlake.skew.joins import fan_out_responses, lookup_join
from sensorlake.skew.ordering import top_n_per_key
from sensorlake.skew.ranges import BoundaryIndex, next_down

# Maximum number of queries per vehicle that are joined directly to its totals.
MAX_DIRECT_JOIN_QUERIES = 16


def _exceedance_totals(
    rows: DataFrame,
    group_cols: Sequence[str],
    reading_col: str,
    thresholds: BoundaryIndex,
) -> DataFrame:
    """Aggregate each group's rows above the thresholds, one row per ``block`` of equal totals."""
    # Each window partition has at most one row per threshold.
    descending_window = Window.partitionBy(*group_cols).orderBy(F.desc("rung"))
    running_count = F.sum(F.count("*")).over(descending_window)
    return (
        thresholds.climb(rows.where(is_above(reading_col, 0)), reading_col, "rung")
        .where(F.col("rung") > 1)
        .groupBy(*group_cols, "rung")
        .agg(
            running_count.alias("samples"),
            F.max(F.max(reading_col)).over(descending_window).alias("peak"),
            (F.sum(F.sum(reading_col)).over(descending_window) / running_count).alias(
                "mean_reading"
            ),
            (F.sum(F.sum("speed_kmh")).over(descending_window) / running_count).alias(
                "mean_speed"
            ),
            (F.lead("rung", default=1).over(descending_window) + 1).alias("lowest"),
        )
        .withColumn(
            "block",
            F.explode(thresholds.blocks_between(F.col("lowest"), F.col("rung"))),
        )
        .drop("rung", "lowest")
    )


def _composite_key(**parts: Column) -> Column:
    """Combine integer columns into a null-safe struct join key.

    Spark adds a shuffle if it has to normalise or cast a join key, which it does for doubles and
    for structs whose fields are nullable on only one side.
    """
    fields = [StructField(name, LongType()) for name in parts]
    return F.struct(*parts.values()).cast(StructType(fields))


def _scope_key(veh_id: Column) -> Column:
    """Build a join key from a vehicle id (null for the whole fleet) and a threshold block."""
    return _composite_key(veh_id=veh_id, block=F.col("block"))


def _scope_day_key() -> Column:
    """Build a join key from a scope and a day block."""
    return _composite_key(
        veh_id=F.col("scope.veh_id"), block=F.col("scope.block"), days=F.col("days")
    )


def _index_requests(
    requests: DataFrame, report: str, threshold: float, *bound_cols: str
) -> tuple[DataFrame, BoundaryIndex]:
    """Return the valid requests and an index of their thresholds.

    Each request's ``question`` struct identifies its threshold by index position (``rung``).
    """
    report_requests = valid_requests(
        requests, report, threshold=threshold, row_limit=EVENT_LIMIT
    )
    thresholds = BoundaryIndex.of(report_requests.select("threshold"))
    query_key = F.struct("veh_id", "rung", *bound_cols).alias("question")
    indexed_requests = thresholds.rank(report_requests, F.col("threshold"), "rung")
    return (
        checkpoint(indexed_requests.select("request_id", "row_limit", query_key)),
        thresholds,
    )


def _distinct_queries(requests: DataFrame) -> DataFrame:
    """Deduplicate requests by ``question``, keeping the largest ``row_limit``."""
    return requests.groupBy("question").agg(
        F.min("request_id").alias("request_id"), F.max("row_limit").alias("row_limit")
    )


def _explode_query_scopes(queries: DataFrame, thresholds: BoundaryIndex) -> DataFrame:
    """Explode each query into one row per ``scope`` that it reads from."""
    blocks = queries.withColumn(
        "block", F.explode(thresholds.blocks_around("question.rung"))
    )
    scope = _scope_key(F.col("question.veh_id")).alias("scope")
    return checkpoint(blocks.select(*queries.columns, scope))


def _explode_totals_to_scopes(totals: DataFrame, queries: DataFrame) -> DataFrame:
    """Explode totals into their fleet and vehicle scopes, keeping only the queried scopes."""
    vehicle_scope = F.when(F.col("veh_id").isNotNull(), _scope_key(F.col("veh_id")))
    scoped_totals = totals.withColumn(
        "scope", F.explode(F.array(_scope_key(F.lit(None)), vehicle_scope))
    ).drop("block")
    return lookup_join(
        scoped_totals, queries.select("scope").distinct(), ["scope"], "left_semi"
    )


def _top_rows_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Keep the top ``MAX_EVENT_LIMIT`` rows per key.

    Spark applies this limit in each task before the shuffle, so a hot key cannot overload a task.
    """
    return top_n_per_key(rows, keys, order, MAX_EVENT_LIMIT, "rank_no")


def _rank_query_results(
    queries: DataFrame,
    totals: DataFrame,
    key: str,
    order: Sequence[Column],
    joined_totals: DataFrame | None = None,
) -> DataFrame:
    """Rank each query's results by merging the top rows of each of its keys.

    This is exact, since a row in a query's top N is also in the top N of its own key.
    ``joined_totals`` are already joined to their queries and are ranked with the other rows.
    """
    candidates = fan_out_responses(
        queries, _top_rows_per_key(totals, [key], order), key, "rank_no"
    )
    if joined_totals is not None:
        candidates = candidates.select(*joined_totals.columns).union(joined_totals)
    return _top_rows_per_key(candidates, ["question"], order)


def _split_queries_by_frequency(queries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split queries into those for rarely requested vehicles and the rest, including fleet-wide."""
    queries = checkpoint(queries).withColumn("veh_id", F.col("question.veh_id"))
    hot_vehicles = (
        queries.groupBy("veh_id")
        .count()
        .where(F.col("count") > MAX_DIRECT_JOIN_QUERIES)
    )
    queries_with_counts = lookup_join(queries, hot_vehicles, ["veh_id"], "left")
    is_rare = F.col("veh_id").isNotNull() & F.col("count").isNull()
    return (
        queries_with_counts.where(is_rare).select("veh_id", "question"),
        queries_with_counts.where(~is_rare).drop("veh_id", "count"),
    )


def _join_queries_to_totals(
    totals: DataFrame, queries: DataFrame, thresholds: BoundaryIndex
) -> DataFrame:
    """Join each query to the totals that match its vehicle, threshold and day range."""
    day = F.col("day_num")
    day_min = F.col("question.day_min")
    day_max = F.col("question.day_max")
    return (
        lookup_join(totals, queries, ["veh_id"])
        .where(
            F.array_contains(thresholds.blocks_around("question.rung"), F.col("block"))
        )
        .where(
            (day_min.isNull() | (day >= day_min))
            & (day_max.isNull() | (day <= day_max))
        )
        .drop("block")
    )


def _explode_day_blocks(queries: DataFrame) -> tuple[DataFrame, BoundaryIndex]:
    """Return one row per query and ``cell`` (scope and day block), and an index of day bounds."""
    lower_bound = next_down(F.col("question.day_min").cast("double"))
    upper_bound = F.col("question.day_max")
    days = BoundaryIndex.of(
        queries.select(F.explode(F.array(lower_bound, upper_bound)))
    )
    indexed_queries = days.rank(
        days.rank(queries, lower_bound, "from_rung"), upper_bound, "beyond_rung"
    )
    # Samples with a null day are at index position 0 and are excluded if either bound is set.
    start_position = F.coalesce("from_rung", upper_bound.isNotNull().cast("bigint"))
    end_position = F.coalesce(F.col("beyond_rung") - 1, F.lit(days.top))
    blocks = indexed_queries.withColumn(
        "days", F.explode(days.blocks_between(start_position, end_position))
    )
    cell_key = _scope_day_key().alias("cell")
    return (
        checkpoint(blocks.select("question", "request_id", "row_limit", cell_key)),
        days,
    )


def _explode_trips_to_scope_days(
    trips: DataFrame,
    query_cells: DataFrame,
    days: BoundaryIndex,
    order: Sequence[Column],
) -> DataFrame:
    """Explode each trip into the queried cells in which it could rank within the row limit."""
    trip_cells = (
        _top_rows_per_key(
            days.climb(trips, "day_num", "day_rung"), ["scope", "day_rung"], order
        )
        .withColumn("days", F.explode(days.blocks_around("day_rung")))
        .withColumn("cell", _scope_day_key())
    )
    # Pruning is safe: a trip cannot rank better in a day block than within its own ``day_rung``.
    cell_limits = query_cells.groupBy("cell").agg(F.max("row_limit").alias("longest"))
    return lookup_join(trip_cells, cell_limits, ["cell"]).where(
        F.col("rank_no") <= F.col("longest")
    )


def speeding_requests(requests: DataFrame, samples: DataFrame) -> DataFrame:
    """Return ranked results for valid ``speeding`` requests, one row per request and drive."""
    indexed_requests, thresholds = _index_requests(
        requests, "speeding", SPEEDING_KMH, "day_min", "day_max"
    )
    rare_queries, common_queries = _split_queries_by_frequency(
        _distinct_queries(indexed_requests)
    )
    queries = _explode_query_scopes(common_queries, thresholds)
    query_cells, days = _explode_day_blocks(queries)

    order = most_first("samples", SPEEDING_GROUP_KEY)
    rows = samples.withColumn("day_num", finite("day_num"))
    trips = _exceedance_totals(rows, SPEEDING_GROUP_KEY, "speed_kmh", thresholds)
    trips = checkpoint(trips.drop("mean_reading"))
    candidates = _explode_trips_to_scope_days(
        _explode_totals_to_scopes(trips, queries), query_cells, days, order
    )
    results = _rank_query_results(
        query_cells,
        candidates,
        "cell",
        order,
        _join_queries_to_totals(trips, rare_queries, thresholds),
    ).select(
        "question",
        "rank_no",
        *SPEEDING_GROUP_KEY,
        F.col("samples").alias("speeding_records"),
        round_half_up(F.col("peak"), 2).alias("max_speed_kmh"),
        round_half_up(F.col("mean_speed"), 2).alias("avg_speed_kmh"),
    )
    return fan_out_responses(indexed_requests, results, "question", "rank_no").select(
        "request_id", *results.columns[1:]
    )


def high_rpm_requests(requests: DataFrame, samples: DataFrame) -> DataFrame:
    """Return ranked results for valid ``high_rpm`` requests, one row per request and drive."""
    indexed_requests, thresholds = _index_requests(requests, "high_rpm", HIGH_RPM)
    queries = _explode_query_scopes(_distinct_queries(indexed_requests), thresholds)
    drives = _exceedance_totals(
        samples.where(is_moving()), DRIVE_KEY, "engine_rpm", thresholds
    )
    order = most_first("samples", DRIVE_KEY)
    results = _rank_query_results(
        queries, _explode_totals_to_scopes(drives, queries), "scope", order
    ).select(
        "question",
        "rank_no",
        *DRIVE_KEY,
        F.col("samples").alias("high_rpm_samples"),
        round_half_up(F.col("peak"), 1).alias("max_rpm"),
        round_half_up(F.col("mean_reading"), 1).alias("avg_rpm"),
        round_half_up(F.col("mean_speed"), 2).alias("avg_speed_kmh"),
    )
    return fan_out_responses(indexed_requests, results, "question", "rank_no").select(
        "request_id", *results.columns[1:]
    )


def top_speeding_by_threshold(requests: DataFrame, samples: DataFrame) -> DataFrame:
    """Return the top speeding vehicle per distinct threshold in valid ``fleet_summary`` requests."""
    report_requests = valid_requests(requests, "fleet_summary", threshold=SPEEDING_KMH)
    thresholds = BoundaryIndex.of(report_requests.select("threshold"))
    sort_key = F.struct((-F.col("samples")).alias("fewer"), "veh_id", "samples")
    block_stats = (
        _exceedance_totals(
            samples.where(all_present("veh_id")), ["veh_id"], "speed_kmh", thresholds
        )
        .groupBy("block")
        .agg(F.count("*").alias("vehicles"), F.min(sort_key).alias("leader"))
    )
    request_counts = report_requests.groupBy("threshold").agg(
        F.count("*").alias("requests")
    )
    return (
        thresholds.rank(request_counts, F.col("threshold"), "rung")
        .withColumn("block", F.explode(thresholds.blocks_around("rung")))
        .join(block_stats, "block", "left")
        .groupBy("threshold", "requests")
        .agg(
            F.coalesce(F.sum("vehicles"), F.lit(0)).alias("speeding_vehicles"),
            F.min("leader")["veh_id"].alias("veh_id"),
            F.min("leader")["samples"].alias("events"),
        )
    )
